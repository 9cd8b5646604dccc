"""Token counts of documents, without making their token ids.

Texts split into pre-tokens whose tokens never depend on what stands around them.  A
task counts the tokens of each distinct pre-token once and joins these counts, by
dictionary code, to the pre-tokens of its documents; a document's count is their sum.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicstats.llm.text_batches import spread, text_slices, words_of

# How byte-level BPE splits text into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]")
REMEMBERED_PRE_TOKENS = 250_000


def _token_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _blanks_go_with_last(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A piece without text or with white space in front belongs to the white space before it."""
    blank = np.array([not piece or bool(WHITE_SPACE.match(piece)) for piece in pieces])
    return blank, np.zeros(len(pieces), bool)


class TokenCounter:
    """Counts tokens as a byte-level BPE tokenizer file does, special strings in texts included."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        settings = json.loads(tokenizer_json)
        vocabulary, byte_of = settings["model"]["vocab"], _token_bytes()
        merges = [m.split(" ") if isinstance(m, str) else m for m in settings["model"]["merges"]]
        merged = [vocabulary["".join(m)] for m in merges]
        if settings["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError("not a byte-level BPE whose ids follow its merges")
        self._special = [token["content"] for token in settings["added_tokens"]]
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in self._special}
        self._encode = tiktoken.Encoding("counts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._counts: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        marks = np.zeros(len(texts), np.int64)
        for special in self._special:
            marks += pc.fill_null(pc.count_substring(texts, special), 0).to_numpy(zero_copy_only=False)
        marked = np.flatnonzero(marks)
        plain = self._count_plain(texts)
        if len(marked):  # what stands between special strings is split on its own
            parts = [re.split("|".join(map(re.escape, self._special)), texts[i].as_py()) for i in marked.tolist()]
            counts = self._count_plain(pa.array([p for part in parts for p in part], pa.string()))
            plain[marked] = np.add.reduceat(counts, np.cumsum([0, *map(len, parts[:-1])]))
        return plain + marks

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        if len(self._counts) > REMEMBERED_PRE_TOKENS:
            self._counts = {}
        codes, words, per_text = words_of(texts, _blanks_go_with_last, first_space=False)
        self._counts.update((w, len(self._encode(w))) for w in words if w not in self._counts)
        counts = np.fromiter(map(self._counts.__getitem__, words), np.int64, len(words))[codes]
        totals = np.append(0, np.cumsum(counts))
        ends = np.cumsum(per_text)
        return spread(totals[ends] - totals[ends - per_text], texts)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of every text: the id column, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    A null text counts as empty and has 0 tokens.  Repeated rows stay repeated, null ids
    stay null, and other columns of ``docs`` are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer.value)
        for batch in text_slices(batches):
            sizes = pc.binary_length(batch.column("text")).fill_null(0).cast(pa.int64())
            tokens = pa.array(counter.count(batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, tokens], names=["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counted = rows.mapInArrow(run, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
