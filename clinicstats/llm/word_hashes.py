"""Hashes of words and of runs of words, and a compact sketch of which hashes recur."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from clinicstats.llm.text_batches import mixed, text_slices
from clinicstats.sources.tables import cut_lineage

FACTOR = np.uint64(0x9E3779B97F4A7C15)
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# One byte for each cell of a sketch: 16 MB however large the corpus is.  A sketch that is
# too small for its corpus lets more through to the exact steps, but loses nothing; raise
# this by one for each doubling of a corpus beyond a few gigabytes.
CELL_BITS = 24


def _byte_values(lower: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[SPACES] = 0
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


def word_hashes(texts: pa.Array, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts, one text after the other, and each text's number of words.

    Words stand between bytes 0x20 and 0x09 to 0x0D; ``lower`` makes A to Z equal to a to z.
    """
    parts = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
    data = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
    ends = np.cumsum([len(part) + 1 for part in parts])
    inside = ~SPACES[data]
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(parts), np.int64)
    widths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, widths)
    powers = np.cumprod(np.full(widths.max(), FACTOR, np.uint64))
    hashes = np.add.reduceat(_VALUES[lower][data[starts[0] :]] * powers[place], starts - starts[0])
    return mixed(hashes), np.diff(np.append(0, np.searchsorted(starts, ends)))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words."""
    out = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for step in range(length if len(out) else 0):
        out = out * FACTOR + words[step : step + len(out)]
    return mixed(out)


def recurrence_sketch(
    docs: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], segments: int, cell_bits: int = CELL_BITS, slices: Callable = text_slices
) -> np.ndarray:
    """How often hashes recur over documents: one byte for each of ``2 ** cell_bits`` cells.

    ``hashes`` gives the distinct hashes of each document of a batch of ``docs``, which
    ``slices`` cuts into pieces that fit in memory.  A
    cell is 0 unless one of its hashes is in two documents or more, then it is about eight
    times the binary logarithm of the most documents that share one.  Tasks send packed
    hashes to the segment that counts them; only the sketch comes to the driver.
    """
    segment_bits = min(max(0, (segments - 1).bit_length()), cell_bits, 14)
    cells = 1 << (cell_bits - segment_bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = list(hashes(batch))
            values = np.concatenate(found) if found else np.empty(0, np.uint64)
            if not len(values):
                continue
            # The upper bits name the segment; the lower 48 go there.
            to = (values >> np.uint64(48)).astype(np.int64) & ((1 << segment_bits) - 1)
            order = np.argsort(to.astype(np.uint16), kind="stable")
            low = np.ascontiguousarray(values[order]).view(np.uint8).reshape(-1, 8)[:, :6]
            names, first = np.unique(to[order], return_index=True)
            packed = [low[a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(low)))]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(packed, pa.binary())], names=["segment", "packed"])

    def count(part: pd.DataFrame) -> pd.DataFrame:
        low = np.frombuffer(b"".join(part["packed"]), np.uint8).reshape(-1, 6)
        values = np.zeros((len(low), 8), np.uint8)
        values[:, :6] = low
        values = values.view(np.uint64).ravel()
        values.sort()
        first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        times = np.diff(np.append(first, len(values)))
        again = times > 1
        sketch = np.zeros(cells, np.uint8)
        level = np.minimum(8 * np.log2(times[again]), 255).astype(np.uint8)
        np.maximum.at(sketch, (values[first[again]] & np.uint64(cells - 1)).astype(np.int64), level)
        return pd.DataFrame({"segment": [part["segment"].iloc[0]], "packed": [sketch.tobytes()]})

    schema = "segment int, packed binary"
    whole = np.zeros((1 << segment_bits, cells), np.uint8)
    counted = docs.mapInArrow(deal, schema).groupBy("segment").applyInPandas(count, schema)
    for row in cut_lineage(counted, "sketch").toLocalIterator():
        whole[row.segment] = np.frombuffer(row.packed, np.uint8)
    return whole


def recurrence(sketch: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The sketch's value for each hash; 0 means that no two documents share it."""
    segment = (hashes >> np.uint64(48)).astype(np.int64) & (sketch.shape[0] - 1)
    return sketch[segment, (hashes & np.uint64(sketch.shape[1] - 1)).astype(np.int64)]
