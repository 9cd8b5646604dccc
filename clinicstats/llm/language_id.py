"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary classifier over hashed character
trigrams predicts each bit; a text gets the language whose codeword loses least against
the predicted bits, each weighted by how sure its classifier is.  Two codewords at nearly
the same loss mark the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicstats.llm.text_batches import text_slices, texts_of

UNDETERMINED = "und"
BUCKETS = 1 << 15
# Labelled documents that a model is fitted on, at most about.
TRAINING_DOCUMENTS = 20_000
# How fast a bit's certainty grows with the mean evidence of a trigram.
STEEPNESS = 4.0
# Below this lead in score over the next language a text counts as ambiguous.
AMBIGUOUS_LEAD = 0.1


@dataclass
class LanguageModel:
    """Languages, their codewords (+1 or -1 for each bit) and the bits' trigram weights."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def codewords(n_languages: int) -> np.ndarray:
    """One row of bits for each language.

    Up to six languages get every way to split them in two; more get random codewords,
    long enough that any two differ in about half of their bits.
    """
    if n_languages <= 6:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(0, n_languages - 1)) if -1 in rest]
        return np.array(splits, dtype=np.float32).reshape(len(splits), n_languages).T
    draw = np.random.default_rng(0)
    return draw.choice(np.array([-1, 1], np.float32), (n_languages, 15 * int(np.ceil(np.log2(n_languages)))))


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter trigrams of all texts, where each text's start, and whether it has a letter.

    Whatever isn't a letter counts as a space; texts are set apart by spaces.
    """
    padded = [f" {text.lower()}  " for text in texts]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4")
    starts = np.cumsum([0, *map(len, padded[:-1])])
    letter = _letters()[chars]
    has_letter = np.logical_or.reduceat(letter, starts)
    code = np.where(letter, chars, np.uint32(0))
    spread = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA77) + code[2:] * np.uint32(0xC2B2AE3D)
    spread ^= spread >> np.uint32(15)
    return np.append((spread * np.uint32(0x27D4EB2F)) >> np.uint32(17), [0, 0]), starts, has_letter


def fit_languages(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Fit the bit classifiers on at most about ``max_documents`` labelled rows, the same number for each language.

    Rows are drawn one by one, with a fixed seed; a language with fewer rows than its part
    is used whole.  Trigrams are counted by language on the executors; the driver gets one
    row of counts for each language.  Rows without a text or label teach nothing.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    known = labelled.where(F.col(lang_column).isNotNull()).groupBy(F.col(lang_column).alias("lang")).agg(F.count(F.lit(1)).alias("documents")).collect()
    shares = F.create_map(*[F.lit(x) for row in known for x in (row.lang, max_documents / len(known) / row.documents)])
    drawn = rows.where(F.rand(seed=0) < shares[F.col("lang")]) if known else rows.limit(0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            grams, starts, _ = _trigrams(texts_of(batch))
            for lang, part in zip(batch.column("lang").to_pylist(), np.split(grams, starts[1:])):
                # Every document weighs the same, however long it is.
                counts[lang] = counts.get(lang, 0) + np.bincount(part, minlength=BUCKETS) * (1000.0 / len(part))
        for lang, total in counts.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": [total.tolist()]})

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.array(row.as_py()) for row in table.column("counts"))
        return pa.table({"lang": [key[0].as_py()], "counts": [total.tolist()]})

    schema = "lang string, counts array<double>"
    counted = drawn.select("text", "lang").mapInArrow(count, schema).groupBy("lang").applyInArrow(add, schema)
    found = sorted((row.lang, np.array(row.counts)) for row in counted.collect())
    languages = [lang for lang, _ in found]
    words = codewords(len(languages))
    if not languages:
        return LanguageModel([], words, np.zeros((BUCKETS, 0), np.float32))
    frequent = np.stack([counts for _, counts in found])
    shares = (frequent + 0.5) / (frequent.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    weights = np.stack([np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0)) for bit in words.T], axis=1) if words.size else np.zeros((BUCKETS, 0))
    weights[0] = 0  # between words
    return LanguageModel(languages, words, weights.astype(np.float32))


def predict(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score from 0 to 1, and ambiguity of each text."""
    grams, starts, has_letter = _trigrams(texts)
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
    telling = np.maximum(np.add.reduceat((grams != 0).astype(np.int64), starts), 1)
    bits = np.stack([np.add.reduceat(w[grams], starts, dtype=np.float64) / telling for w in model.weights.T], axis=1) if model.weights.shape[1] else np.zeros((len(texts), 0))
    # Logistic loss of each codeword against the bits' evidence.
    loss = np.stack([np.logaddexp(0, -STEEPNESS * bits * word).sum(axis=1) for word in model.codewords], axis=1)
    likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
    scores = likely / likely.sum(axis=1, keepdims=True)
    best = scores.argmax(axis=1)
    top = np.sort(scores, axis=1)[:, ::-1]
    lead = top[:, 0] - top[:, 1] if len(model.languages) > 1 else np.ones(len(texts))
    names = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best.tolist(), has_letter.tolist())]
    return names, np.where(has_letter, top[:, 0], 0.0), has_letter & (lead < AMBIGUOUS_LEAD)


def identify(docs: DataFrame, model: LanguageModel, text: Column | str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous`` put in place of columns so named.

    A null text, or one without a letter, gets ``und`` and score 0.  Only the text counts.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    added = ("lang_pred", "score", "ambiguous")
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in kept]).alias("row"), (docs[text] if isinstance(text, str) else text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            names, scores, ambiguous = predict(known.value, texts_of(batch))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(names), pa.array(scores), pa.array(ambiguous)], names=["row", *added])

    out = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, ambiguous boolean")
    return out.select("row.*", *added)
