"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

Texts fall into words that no piece can span (a piece holds the space mark only at
its start).  The distinct words of a task are encoded together: one flat array of
symbols, and in each round the best-ranked adjacent pair of every word, leftmost
first, is merged in all words at once.  Words without a mergeable pair leave the
array.  Documents are then put together from the words' ids by array indexing.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicstats.llm.text_batches import expand, spread, text_slices, words_of

SPACE_MARK = "▁"
# Text encoded at a time, in bytes.
SLICE_BYTES = 1 << 19
# Distinct words a task remembers before it starts afresh.
REMEMBERED_WORDS = 100_000
# New words encoded at a time.
WORDS_AT_ONCE = 10_000
# A word with more symbols is merged by a priority queue: its merges are too many for rounds over arrays.
LONG_WORD = 512
NEVER = np.iinfo(np.int64).max


@dataclass
class PieceTables:
    """A BPE piece model as arrays."""

    size: int
    bos: int
    eos: int
    bytes_from: int  # id of the piece of byte 0; the 256 byte pieces follow each other
    char_ids: dict[str, int]
    pair_keys: np.ndarray  # left id * size + right id, ascending
    pair_ranks: np.ndarray  # smaller merges first
    pair_merged: np.ndarray
    surfaces: list[bytes]  # what each piece decodes to


def load_pieces(model_file: str) -> PieceTables:
    """Read a BPE model with byte fallback, no text normalisation and a leading space mark."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.vocab_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    byte_ids = [i for i in range(size) if model.is_byte(i)]
    if len(byte_ids) != 256 or byte_ids[-1] - byte_ids[0] != 255:
        raise ValueError("the model has no byte fallback")
    if any(SPACE_MARK in pieces[i].lstrip(SPACE_MARK) for i in plain):
        raise ValueError("the model has pieces that span words")
    if model.encode(" ﬁ", out_type=str)[0] != SPACE_MARK * 2:
        raise ValueError("the model normalises text")
    ids = {pieces[i]: i for i in plain}
    scores = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
    pairs = {}
    for i in plain:
        for cut in range(1, len(pieces[i])):
            left, right = ids.get(pieces[i][:cut]), ids.get(pieces[i][cut:])
            if left is not None and right is not None:
                pairs[left * size + right] = (scores[model.get_score(i)], i)
    keys = np.array(sorted(pairs), dtype=np.int64)
    surfaces = [pieces[i].replace(SPACE_MARK, " ").encode() for i in range(size)]
    for i in range(size):
        if model.is_control(i):
            surfaces[i] = b""
        elif model.is_unknown(i):
            surfaces[i] = " ⁇ ".encode()
    for byte, i in enumerate(byte_ids):
        surfaces[i] = bytes([byte])
    return PieceTables(
        size=size,
        bos=model.bos_id(),
        eos=model.eos_id(),
        bytes_from=byte_ids[0],
        char_ids={piece: i for piece, i in ids.items() if len(piece) == 1},
        pair_keys=keys,
        pair_ranks=np.array([pairs[k][0] for k in keys.tolist()], dtype=np.int64),
        pair_merged=np.array([pairs[k][1] for k in keys.tolist()], dtype=np.int64),
        surfaces=surfaces,
    )


def _spaces_go_with_next(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Nothing between two spaces: both belong to the word that follows them."""
    empty = np.array([not piece for piece in pieces])
    return np.zeros(len(pieces), bool), empty


class PieceCodec:
    """Encodes and decodes texts as the SentencePiece library does with the same model."""

    def __init__(self, tables: PieceTables):
        self.tables = tables
        self._char_table = np.full(0x110000, -1, dtype=np.int64)
        for char, i in tables.char_ids.items():
            self._char_table[ord(char)] = i
        self._char_table[ord(" ")] = self._char_table[ord(SPACE_MARK)]
        self._surface_bytes = np.frombuffer(b"".join(tables.surfaces), np.uint8)
        self._surface_sizes = np.array([len(s) for s in tables.surfaces], dtype=np.int64)
        self._surface_starts = np.cumsum(self._surface_sizes) - self._surface_sizes
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.empty(0, np.int32)
        self._starts = np.empty(0, np.int64)
        self._sizes = np.empty(0, np.int64)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each symbol pair; NEVER where no piece fits."""
        keys = left * self.tables.size + right
        at = np.minimum(np.searchsorted(self.tables.pair_keys, keys), len(self.tables.pair_keys) - 1)
        fits = (self.tables.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(fits, self.tables.pair_ranks[at], NEVER), self.tables.pair_merged[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each word has."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._char_table[chars]
        symbols = np.where(symbols < 0, -1 - chars.astype(np.int64), symbols)  # unknown characters stay below zero
        word = np.repeat(np.arange(len(words)), sizes)
        done_words, done_symbols = [], []
        for i in np.flatnonzero(sizes > LONG_WORD):
            merged = self._merge_long(symbols[word == i])
            done_words.append(np.full(len(merged), i))
            done_symbols.append(merged)
        short = sizes[word] <= LONG_WORD
        symbols, word = symbols[short], word[short]
        if len(symbols):
            ranks, merged = self._pairs(symbols, np.append(symbols[1:], -1))
            ranks[np.append(word[1:] != word[:-1], True)] = NEVER
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(ranks, first)
            length = np.diff(np.append(first, len(word)))
            here = np.repeat(best, length)
            going = here < NEVER
            if not going.all():
                done_words.append(word[~going])
                done_symbols.append(symbols[~going])
                symbols, word, ranks, merged, here = symbols[going], word[going], ranks[going], merged[going], here[going]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == here)
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])]  # the leftmost of each word
            symbols[at] = merged[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, ranks, merged = symbols[keep], word[keep], ranks[keep], merged[keep]
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            right = np.minimum(changed + 1, len(symbols) - 1)
            new_ranks, merged[changed] = self._pairs(symbols[changed], symbols[right])
            ranks[changed] = np.where((word[changed] == word[right]) & (right > changed), new_ranks, NEVER)
        if not done_words:
            return np.empty(0, np.int32), sizes
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        return self._with_bytes(word[order], symbols[order], len(words))

    def _with_bytes(self, word: np.ndarray, symbols: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters without a piece as the pieces of their bytes."""
        unknown = np.flatnonzero(symbols < 0)
        if len(unknown):
            spelt = [chr(-1 - s).encode("utf-8", "replace") for s in symbols[unknown].tolist()]
            width = np.ones(len(symbols), np.int64)
            width[unknown] = [len(s) for s in spelt]
            starts = np.cumsum(width) - width
            word, symbols = np.repeat(word, width), np.repeat(symbols, width)
            symbols[expand(starts[unknown], width[unknown])] = np.frombuffer(b"".join(spelt), np.uint8).astype(np.int64) + self.tables.bytes_from
        return symbols.astype(np.int32), np.bincount(word, minlength=n_words)

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The same merges for one long word, best pair first, from a priority queue."""
        values = symbols.tolist()
        after, before = list(range(1, len(values))) + [-1], list(range(-1, len(values) - 1))
        ranks, merged = self._pairs(symbols[:-1], symbols[1:])
        queue = [(r, i, values[i], values[i + 1], m) for i, (r, m) in enumerate(zip(ranks.tolist(), merged.tolist())) if r < NEVER]
        heapq.heapify(queue)
        lookup = self._pair_dict()
        while queue:
            _, i, left, right, new = heapq.heappop(queue)
            j = after[i]
            if values[i] != left or j < 0 or values[j] != right:
                continue  # one of the two has been merged since
            values[i], values[j] = new, None
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and values[a] >= 0 and values[b] >= 0:
                    found = lookup.get(values[a] * self.tables.size + values[b])
                    if found:
                        heapq.heappush(queue, (found[0], a, values[a], values[b], found[1]))
        return np.array([v for v in values if v is not None], dtype=np.int64)

    def _pair_dict(self) -> dict[int, tuple[int, int]]:
        if not hasattr(self, "_lookup"):
            t = self.tables
            self._lookup = dict(zip(t.pair_keys.tolist(), zip(t.pair_ranks.tolist(), t.pair_merged.tolist())))
        return self._lookup

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, with begin and end ids; and each text's number of ids."""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        column = pc.replace_substring(texts, SPACE_MARK, " ")
        codes, words, counts = words_of(column, _spaces_go_with_next, first_space=True)
        new = [w for w in dict.fromkeys(words) if w not in self._known]
        if new:
            parts = [self.encode_words(new[i : i + WORDS_AT_ONCE]) for i in range(0, len(new), WORDS_AT_ONCE)]
            ids, sizes = (np.concatenate(part) for part in zip(*parts))
            self._known.update(zip(new, range(len(self._sizes), len(self._sizes) + len(new))))
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
            self._sizes = np.concatenate([self._sizes, sizes])
            self._ids = np.concatenate([self._ids, ids])
        known = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))[codes]
        sizes = self._sizes[known]
        ids = self._ids[expand(self._starts[known], sizes)]
        ends = np.append(0, np.cumsum(sizes))[np.cumsum(spread(counts, column))]  # where each text ends in ids
        starts = np.append(0, ends[:-1])
        out = np.insert(ids, np.stack([starts, ends], axis=1).ravel(), np.tile([self.tables.bos, self.tables.eos], len(texts)))
        return out.astype("<u4"), ends - starts + 2

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """UTF-8 text of each run of ``sizes`` ids; the space mark put before the text is dropped."""
        widths = self._surface_sizes[ids]
        surface = self._surface_bytes[expand(self._surface_starts[ids], widths)].tobytes()
        ends = np.append(0, np.cumsum(widths))[np.cumsum(sizes)].tolist()
        return [surface[a:b].removeprefix(b" ") for a, b in zip([0, *ends[:-1]], ends)]


def _over(docs: DataFrame, model_file: str, work, schema: str, id_column: str, text_column: str) -> DataFrame:
    tables = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(tables.value)
        for batch in text_slices(batches, most=SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("id"), *work(codec, batch.column("text"))], names=[f.split()[0] for f in schema.split(", ")])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, schema.replace("id KIND", f"id {kind}", 1)).withColumnRenamed("id", id_column)


def encode_documents(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Piece ids of every text, with begin and end ids: the id column and ``ids array<int>``.

    A null text counts as empty and gives begin and end alone.  Repeated rows stay
    repeated, null ids stay null, and other columns of ``docs`` are ignored.
    """

    def work(codec: PieceCodec, texts: pa.Array) -> list[pa.Array]:
        ids, sizes = codec.encode(texts)
        return [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids.astype(np.int32)))]

    return _over(docs, model_file, work, "id KIND, ids array<int>", id_column, text_column)


def decode_documents(encoded: DataFrame, model_file: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Text of every row's piece ids: the id column and ``text``.  Null ids give a null text."""
    tables = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(tables.value)
        for batch in batches:
            texts = [None if ids is None else codec.decode(np.array(ids, np.int64), np.array([len(ids)]))[0].decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], names=["id", "text"])

    kind = encoded.schema[id_column].dataType.simpleString()
    rows = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    return rows.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_column)


def round_trip_digests(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every text and return digests instead of the data itself.

    Columns: the id, ``n_tokens`` (begin and end included), ``ids_sha256`` over the ids
    as little-endian unsigned 32-bit integers, ``decoded_sha256`` over the decoded UTF-8
    text.  Nulls and repeated rows as in ``encode_documents``.
    """

    def work(codec: PieceCodec, texts: pa.Array) -> list[pa.Array]:
        ids, sizes = codec.encode(texts)
        ends = np.cumsum(sizes).tolist()
        digests = [hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip([0, *ends[:-1]], ends)]
        decoded = [hashlib.sha256(text).hexdigest() for text in codec.decode(ids, sizes)]
        return [pa.array(sizes, pa.int64()), pa.array(digests), pa.array(decoded)]

    return _over(docs, model_file, work, "id KIND, n_tokens bigint, ids_sha256 string, decoded_sha256 string", id_column, text_column)
