"""Removal of passages that a document with a smaller id has as well.

A passage is a window of 50 words.  Repeated passages are found by doubling: windows of 12
words that recur are extended to 25, and of those that recur to 50; the rest is never
looked at again.  At the shorter lengths each 50-word window is stood for by the smallest
hash of the windows inside it, which equal passages have in common, so one window in about
twenty is counted and none is missed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicstats.llm.text_batches import text_slices, texts_of
from clinicstats.llm.word_hashes import CELL_BITS, recurrence, recurrence_sketch, run_hashes, word_hashes
from clinicstats.sources.tables import cut_lineage

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE_WORDS = 50


def _levels(passage: int) -> list[int]:
    """Window lengths before the passage's own, each half the next."""
    return [max(1, passage // 4), max(1, passage // 2)]


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :]) if step < width else values


class _Passages:
    """The passages of a batch of texts that recur at every length in ``sketches``."""

    def __init__(self, texts: pa.Array, passage: int, sketches: list[np.ndarray]):
        self.words, counts = word_hashes(texts, lower=False)
        self.ends = np.cumsum(counts)
        self.begins = self.ends - counts
        number = len(self.words) - passage + 1
        self.starts = np.flatnonzero(np.repeat(self.ends, counts)[: max(0, number)] >= np.arange(max(0, number)) + passage)
        self.passage = passage
        for length, sketch in zip(_levels(passage), sketches):
            if len(self.starts):
                self.starts = self.starts[recurrence(sketch, self.keys(length)) > 0]

    def keys(self, length: int) -> np.ndarray:
        """For each passage the smallest hash of its windows of ``length`` words."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        return _sliding_least(run_hashes(self.words, length), self.passage - length + 1)[self.starts]

    def by_text(self, values: np.ndarray) -> Iterator[np.ndarray]:
        cuts = np.searchsorted(self.starts, self.ends[:-1])
        return (np.unique(part) for part in np.split(values, cuts))


def repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS, cell_bits: int = CELL_BITS) -> DataFrame:
    """Word ranges to remove from documents: rows (id, digest, froms, tos).

    ``docs`` has rows (id, digest, text); ranges are word numbers from 0, ends exclusive,
    and apply to the rows with that id and digest.
    """
    segments = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.where("id IS NOT NULL AND text IS NOT NULL")
    sketches = []
    for length in _levels(passage):
        known = docs.sparkSession.sparkContext.broadcast(list(sketches))

        def hashes(batch: pa.RecordBatch, known=known, length=length) -> Iterator[np.ndarray]:
            found = _Passages(batch.column("text"), passage, known.value)
            return found.by_text(found.keys(length))

        sketches.append(recurrence_sketch(docs, hashes, segments, cell_bits))
        known.destroy()
    known = docs.sparkSession.sparkContext.broadcast(sketches)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(text_slices(batches)):
            found = _Passages(batch.column("text"), passage, known.value)
            if not len(found.starts):
                continue
            values, ids = found.keys(passage), batch.column("id").to_numpy()
            owner = ids[np.searchsorted(found.ends, found.starts, side="right")]
            to = (values % np.uint64(segments)).astype(np.int64)
            order = np.argsort(to, kind="stable")
            names, first = np.unique(to[order], return_index=True)
            rows = [{"segment": -1 - (task + number) % segments, "slice": task + number, "places": None, "owners": None,
                     "values": np.stack([ids, batch.column("digest").to_numpy(), found.begins, found.ends]).astype(np.int64).tobytes()}]
            for name, part in zip(names.tolist(), np.split(order, first[1:])):
                rows.append({"segment": name, "slice": task + number, "places": found.starts[part].astype(np.uint32).tobytes(),
                             "owners": owner[part].astype(np.int64).tobytes(), "values": values[part].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("segment", pa.int64()), ("slice", pa.int64()), ("places", pa.binary()), ("owners", pa.binary()), ("values", pa.binary())]))

    def later(part: pd.DataFrame) -> pd.DataFrame:
        """Places of passages that a smaller id has as well; a slice's list of documents passes through."""
        if part["segment"].iloc[0] < 0:
            return part[["slice", "values"]].assign(places=None)
        sizes = part["places"].map(len).to_numpy() // 4
        values = np.frombuffer(b"".join(part["values"]), np.uint64)
        owners = np.frombuffer(b"".join(part["owners"]), np.int64)
        order = np.lexsort((owners, values))
        first = np.append(True, values[order][1:] != values[order][:-1])
        least = np.empty(len(order), np.int64)
        least[order] = owners[order][np.flatnonzero(first)][np.cumsum(first) - 1]
        again = np.split(owners > least, np.cumsum(sizes)[:-1])
        places = [np.frombuffer(p, np.uint32)[a].tobytes() for p, a in zip(part["places"], again)]
        return pd.DataFrame({"slice": part["slice"], "places": places, "values": None})

    def ranges(part: pd.DataFrame) -> pd.DataFrame:
        ids, digests, begins, ends = np.frombuffer(part["values"].dropna().iloc[0], np.int64).reshape(4, -1)
        starts = np.sort(np.frombuffer(b"".join(part["places"].dropna()), np.uint32).astype(np.int64))
        text = np.searchsorted(ends, starts, side="right")
        opens = np.append(True, (starts[1:] > starts[:-1] + passage) | (text[1:] != text[:-1])) if len(starts) else np.empty(0, bool)
        froms, tos = starts[opens], starts[np.append(opens[1:], True)] + passage if len(starts) else starts
        owner = text[opens]
        own, at = np.unique(owner, return_index=True)
        # Lists need the type object, also where a slice has nothing to remove.
        cut = lambda x: pd.Series([p.tolist() for p in np.split(x - begins[owner], at[1:])] if len(own) else [], dtype=object)
        return pd.DataFrame({"id": ids[own], "digest": digests[own], "froms": cut(froms), "tos": cut(tos)})

    dealt = docs.mapInArrow(deal, "segment bigint, slice bigint, places binary, owners binary, values binary")
    judged = dealt.groupBy("segment").applyInPandas(later, "slice bigint, places binary, values binary")
    found = cut_lineage(judged.groupBy("slice").applyInPandas(ranges, "id bigint, digest bigint, froms array<bigint>, tos array<bigint>"), "passages")
    known.destroy()
    return found


def remove_repeated(docs: DataFrame, passage: int = PASSAGE_WORDS, id_column: str = "doc_id", text_column: str = "text", cell_bits: int = CELL_BITS) -> DataFrame:
    """Every document without the words of passages that a smaller id has as well.

    Columns: the id, ``n_words``, ``n_removed`` and ``kept``: the words left, joined by
    single spaces.  Windows are judged on the texts as given.  A null text has no words;
    rows without an id keep all words and take none from others; rows that share an id
    keep what only they have.  Repeated rows stay repeated; other columns are ignored.
    """
    digest = F.xxhash64(F.col(text_column))
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), digest.alias("digest"), F.col(text_column).alias("text"))
    removed = repeated_passages(rows, passage, cell_bits).dropDuplicates(["id", "digest"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, gone, kept = [], [], []
            for text, froms, tos in zip(texts_of(batch), batch.column("froms").to_pylist(), batch.column("tos").to_pylist()):
                words = WORDS.findall(text)
                counts.append(len(words))
                for start, end in zip(reversed(froms or []), reversed(tos or [])):
                    del words[start:end]
                gone.append(counts[-1] - len(words))
                kept.append(" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "kept"])

    # The ranges grow with the corpus, so they are never broadcast.
    joined = rows.join(removed.hint("merge"), ["id", "digest"], "left").select("id", "text", "froms", "tos")
    return joined.mapInArrow(run, "id bigint, n_words bigint, n_removed bigint, kept string").withColumnRenamed("id", id_column)
