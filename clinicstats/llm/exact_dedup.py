"""Exact duplicates by recipes of content-defined chunks.

A text is cut where its own bytes say so.  Each chunk gets an identifier, and the text
becomes the list of them; the list is cut and named in the same way until one identifier
is left.  Every chunk, lists included, is compared once with the others of its identifier,
so equal identifiers mean equal texts.  After that only identifiers move between tasks,
never documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicstats.llm.ranges import join_groups
from clinicstats.llm.text_batches import mixed, text_slices
from clinicstats.sources.tables import cut_lineage

# A cut is decided by the eight bytes before it; one place in MEAN_CHUNK is a cut.
MEAN_CHUNK = 4096
MOST_CHUNK = 8 * MEAN_CHUNK
IDENTIFIER_BYTES = 16


def chunks(data: bytes) -> list[bytes]:
    """``data`` cut at content-defined places, and after MOST_CHUNK bytes without one."""
    if len(data) <= MEAN_CHUNK:
        return [data]
    words = np.zeros(len(data) - 7, np.uint64)
    values = np.frombuffer(data, np.uint8)
    for place in range(8):
        words = words << np.uint64(8) | values[place : place + len(words)]
    cuts = [0]
    for cut in [*(np.flatnonzero(mixed(words) % np.uint64(MEAN_CHUNK) == 0) + 8).tolist(), len(data)]:
        while cut - cuts[-1] > MOST_CHUNK:
            cuts.append(cuts[-1] + MOST_CHUNK)
        if cut > cuts[-1]:
            cuts.append(cut)
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def recipe(data: bytes, size: int) -> Iterator[tuple[bytes, bytes]]:
    """Identifier and content of every chunk of ``data`` and of its lists; the last names the whole."""
    level = 0
    while True:
        parts = [bytes([level]) + part for part in chunks(data)]
        names = [blake2b(part, digest_size=size).digest() for part in parts]
        yield from zip(names, parts)
        if len(names) == 1:
            return
        data, level = b"".join(names), level + 1


def _bytes(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def _ambiguous(rows: DataFrame, size: int) -> bool:
    """Whether two different chunks share an identifier of ``size`` bytes."""

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = {part for data in _bytes(batch) for part in recipe(data, size)}
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.binary()), pa.array([c for _, c in found], pa.binary())], names=["name", "content"])

    distinct = rows.select("text").mapInArrow(contents, "name binary, content binary").distinct()
    return not distinct.groupBy("name").count().where("count > 1").isEmpty()


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", identifier_bytes: int = IDENTIFIER_BYTES) -> DataFrame:
    """Every document with its group of equal texts and whether it is the one that stays.

    Columns: the id, ``keep_id`` (largest id of the group), ``group_size``, ``kept`` and
    ``text_sha256``.  A null text equals an empty one.  Of repeated rows with the largest id
    one is kept; a null id is kept only if the group has no other.  Other columns are ignored.
    Should different chunks ever share an identifier, longer ones are used.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    while _ambiguous(rows, identifier_bytes):
        identifier_bytes += 1

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = _bytes(batch)
            names = [[found for found, _ in recipe(data, identifier_bytes)][-1] for data in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.binary()), pa.array([sha256(data).hexdigest() for data in texts])], names=["id", "recipe", "text_sha256"])

    kind = rows.schema["id"].dataType.simpleString()
    named = rows.mapInArrow(name, f"id {kind}, recipe binary, text_sha256 string")
    named = cut_lineage(named.withColumn("row", F.monotonically_increasing_id()), "recipes")
    groups = cut_lineage(named.groupBy("recipe").agg(F.max(F.struct("id", "row")).alias("stays"), F.count("row").alias("group_size")), "groups")
    joined = join_groups(named, groups, "recipe", "group_size")
    return joined.select(F.col("id").alias(id_column), F.col("stays.id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256")
