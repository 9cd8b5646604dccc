"""Document fingerprints by winnowing.

Every run of ``K`` characters is hashed; of each ``WINDOW`` such hashes in a row the
smallest is kept, the rightmost of equal ones, with its position.  Two texts that share
``K + WINDOW - 1`` characters in a row therefore share a kept hash.

Texts of which half is shorter than that have a smaller window, so that half of such a text
is enough, if it has ``K`` characters.  What a window keeps, every smaller one keeps too:
texts with different windows share a hash wherever the larger window promises one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicstats.llm.text_batches import mixed, text_slices, texts_of

K = 16  # a power of two
WINDOW = 64


def window_of(n_chars: int) -> int:
    """Hashes in a window of a text of ``n_chars``: at most WINDOW, and no more than its longer half has."""
    return max(1, min(WINDOW, (n_chars + 1) // 2 - K + 1))


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) and their positions.

    A text shorter than K is one run; the empty text has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(codes):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    if len(codes) < K:
        codes = np.append(codes, np.full(K - len(codes), 0x110000, np.uint64))
    runs, step, factor = mixed(codes), 1, 0x9E3779B97F4A7C15
    while step < K:  # hashes of runs of 2, 4, 8 ... characters
        runs = runs[:-step] * np.uint64(factor) + runs[step:]
        step, factor = 2 * step, factor * factor % 2**64
    places = np.arange(len(runs), dtype=np.uint64)
    # Smaller is a smaller hash, then a place further right.
    least = (mixed(runs) >> np.uint64(32) << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - places)
    span = window_of(len(codes))
    step = 1
    while 2 * step <= span:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < span:
        least = np.minimum(least[: len(least) - (span - step)], least[span - step :])
    kept = least[np.append(True, least[1:] != least[:-1])]
    return (kept >> np.uint64(32)).astype(np.uint32), (np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))).astype(np.int64)


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Share of the distinct kept hashes that two fingerprints have in common; 1 for two empty ones."""
    left, right = np.unique(left), np.unique(right)
    common = len(np.intersect1d(left, right, assume_unique=True))
    together = len(left) + len(right) - common
    return common / together if together else 1.0


def fingerprint_text(hashes: np.ndarray) -> str:
    """A fingerprint's hashes as hexadecimal digits, eight each, in text order."""
    return hashes.astype(">u4").tobytes().hex()


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column with ``hashes array<bigint>`` and ``positions array<bigint>`` of every text.

    A null text counts as empty.  Repeated rows stay repeated; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [winnow(text) for text in texts_of(batch)]
            hashes, positions = ([f[i].astype(np.int64).tolist() for f in found] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(hashes, pa.list_(pa.int64())), pa.array(positions, pa.list_(pa.int64()))], names=["id", "hashes", "positions"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, hashes array<bigint>, positions array<bigint>").withColumnRenamed("id", id_column)


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by the first as many characters of ``following``, or all."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _neighbours(docs: DataFrame, partitions: int) -> DataFrame:
    """Rows (part, id, text, guest) in which every document meets its successor by descending id.

    Ids fall into ``partitions`` ranges.  The first document of a range comes a second
    time, as a guest, at the end of the range before it; that of the first range at the
    end of the last.  Only the ranges' borders and first ids pass through the driver.
    """
    borders = sorted(set(docs.where("id IS NOT NULL").approxQuantile("id", [i / partitions for i in range(1, partitions)], 0.2 / partitions)))
    inner = F.array(*[F.lit(int(b)) for b in borders]) if borders else F.array().cast("array<bigint>")
    # 0 holds the largest ids; null ids come last of all.
    part = F.when(F.col("id").isNull(), len(borders) + 1).otherwise(F.lit(len(borders)) - F.size(F.filter(inner, lambda b: b <= F.col("id"))))
    heads = {r.part: r.head for r in docs.select(part.alias("part"), "id").groupBy("part").agg(F.max("id").alias("head")).collect()}
    order = sorted(heads)
    before = {p: order[i - 1] for i, p in enumerate(order)}
    first = docs.select(part.alias("part"), "id", "text", F.lit(False).alias("guest"))
    ids = [h for h in heads.values() if h is not None]
    wanted = F.col("id").isin(ids) | (F.col("id").isNull() if None in heads.values() else F.lit(False))
    back = F.create_map(*[F.lit(x) for p in order for x in (p, before[p])]) if order else F.lit(None)
    # Of several rows with one id the one with the smallest text is the first.
    guests = first.where(wanted).groupBy("part", "id").agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))
    return first.unionByName(guests.select(back[F.col("part")].alias("part"), "id", "text", F.lit(True).alias("guest"))) if order else first


def compare_with_edits(docs: DataFrame, partitions: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text, of the text with half of it exchanged, and how alike they are.

    The exchanged half comes from the next document by descending id; the last takes it
    from the first.  Rows with one id stand in the order of their texts; a null id comes
    last; a null text counts as empty; a single document is its own successor.  Columns:
    the id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    placed = _neighbours(rows, partitions).repartition(partitions, "part").sortWithinPartitions("part", "guest", F.desc_nulls_last("id"), F.coalesce("text", F.lit("")))
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in text_slices(batches):
            out = []
            for part, i, text, guest in zip(batch.column("part").to_pylist(), batch.column("id").to_pylist(), texts_of(batch), batch.column("guest").to_pylist()):
                hashes = winnow(text)[0]
                if last and last[0] == part:
                    _, own_id, own, own_hashes = last
                    edited = edited_text(own, text)
                    edited_hashes = winnow(edited)[0]
                    digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
                    out.append((own_id, len(own), digest, fingerprint_text(own_hashes), fingerprint_text(edited_hashes), likeness(own_hashes, edited_hashes), likeness(own_hashes, hashes)))
                last = None if guest else (part, i, text, hashes)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out) if out else [[]] * len(names), types)], names=names)

    schema = "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return placed.mapInArrow(run, schema).withColumnRenamed("id", id_column)
