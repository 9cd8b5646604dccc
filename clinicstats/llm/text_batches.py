"""Helpers for working on text columns inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time inside a task, in bytes; one longer text is a slice of its own.
SLICE_BYTES = 2 << 20


def text_slices(batches: Iterator[pa.RecordBatch], text_column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``most`` bytes of text, so memory stays bounded."""
    for batch in batches:
        column = batch.column(text_column)
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, text_column: str = "text") -> list[str]:
    """The texts of a batch as Python strings, null as the empty text."""
    return [text or "" for text in batch.column(text_column).to_pylist()]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the ranges ``start .. start + length``, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def words_of(column: pa.Array, joined, first_space: bool) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Split texts before spaces into dictionary-coded words.

    Returns the words' codes over all texts, the distinct words, and the number of words of
    each text; null and empty texts have none.  A word starts with the space before it; the
    first word of a text does so if ``first_space``.  ``joined(pieces)`` says of each distinct
    piece between two spaces whether it stays with the piece before it and whether it keeps
    the piece after it: two boolean arrays.
    """
    column = column.filter(pc.fill_null(pc.not_equal(column, ""), False)) if len(column) else column
    split = pc.split_pattern(column, " ")
    coded = split.flatten().dictionary_encode()
    codes, pieces = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
    per_text = pc.list_value_length(split).to_numpy().astype(np.int64)
    if not len(codes):
        return codes, [], per_text
    to_last, keeps_next = joined(pieces)
    opens = np.zeros(len(codes), bool)
    opens[np.cumsum(per_text) - per_text] = True
    starts = opens | ~(to_last[codes] | np.append(False, keeps_next[codes[:-1]]))
    at = np.flatnonzero(starts)
    size = np.diff(np.append(at, len(codes)))
    words = [" " + piece for piece in pieces]
    out = codes[at]
    special = np.flatnonzero((size > 1) | (opens[at] & (not first_space)))
    for i in special.tolist():
        text = " ".join([pieces[c] for c in codes[at[i] : at[i] + size[i]].tolist()])
        out[i] = len(words)
        words.append(text if opens[at[i]] and not first_space else " " + text)
    text_number = np.repeat(np.arange(len(per_text)), per_text)
    return out, words, np.bincount(text_number[at], minlength=len(per_text))


def spread(counts: np.ndarray, column: pa.Array) -> np.ndarray:
    """Counts of the non-empty texts of a column as counts of all its texts, 0 for the others."""
    out = np.zeros(len(column), np.int64)
    out[pc.fill_null(pc.not_equal(column, ""), False).to_numpy(zero_copy_only=False)] = counts
    return out
