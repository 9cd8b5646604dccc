"""Collocations: phrases whose words come together more often than their parts alone would.

Frequent words are numbered over the whole corpus.  Each task then counts sequences of word
numbers in a trie whose leaves are hash containers: a container that grows too large bursts
into two under a longer prefix, and when memory runs short whole subtrees are spilled as
sorted runs.  Runs of the same range of prefixes meet in one task, which merges them in
order and never holds more than the runs that are open.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.llm.ranges import in_ranges, join_groups, running
from clinicstats.llm.text_batches import text_slices
from clinicstats.sources.tables import cut_lineage

# Lower-cases A to Z; ends a piece at . , ; : ! ? and line breaks, and a word at spaces and tabs.
BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
SLICE_BYTES = 8 << 20
WORDS_AT_ONCE = 200_000
CONTAINER = 25_000
MOST_PHRASES = 300_000  # in one task's trie
MERGED_AT_ONCE = 300_000
SAMPLED_SLICES = 64
SAMPLED_KEYS = 200  # of each of a sampled slice's steps


def packed(values: np.ndarray) -> bytes:
    """Values compressed byte by byte: all first bytes, then all second ones, which are much alike."""
    return zlib.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def unpacked(data: bytes, kind: np.dtype | type) -> np.ndarray:
    kind = np.dtype(kind)
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


@dataclass(frozen=True)
class Shape:
    """Phrases of up to ``longest`` words, as keys of ``width`` bytes a word; 0 is no word."""

    longest: int
    width: int

    @property
    def key(self) -> np.dtype:
        return np.dtype(f"S{self.longest * self.width}")

    def windows(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Keys of the sequences that start at each word and end before the next 0, of two words or more."""
        padded = np.append(words, np.zeros(self.longest, words.dtype))
        for start in range(0, len(words), WORDS_AT_ONCE):
            stop = min(len(words), start + WORDS_AT_ONCE)
            at = start + np.flatnonzero((padded[start:stop] > 0) & (padded[start + 1 : stop + 1] > 0))
            rows = np.stack([padded[at + i] for i in range(self.longest)], axis=1)
            for place in range(2, self.longest):
                rows[rows[:, place - 1] == 0, place] = 0
            yield rows.astype(f">u{self.width}").view(self.key).ravel()


class PhraseTrie:
    """Counts of phrase keys in hash containers, each for the keys from a prefix up to the next container's."""

    def __init__(self, shape: Shape):
        self.shape, self.size = shape, 0
        self.prefixes, self.containers = [b""], [Counter()]

    def add(self, keys: np.ndarray) -> None:
        place = np.searchsorted(np.array(self.prefixes, self.shape.key), keys, side="right") - 1
        order = np.argsort(place, kind="stable")
        found, first = np.unique(place[order], return_index=True)
        for number, part in reversed(list(zip(found.tolist(), np.split(keys[order], first[1:])))):
            before = len(self.containers[number])
            self.containers[number].update(part.tolist())
            self.size += len(self.containers[number]) - before
            self._burst(number)

    def _burst(self, number: int) -> None:
        """Halve a container that is too large, at the shortest prefix that does so, until none is."""
        container = self.containers[number]
        if len(container) <= CONTAINER:
            return
        keys = sorted(container)
        middle = keys[len(keys) // 2]
        prefix = next(middle[:end] for end in range(self.shape.width, self.shape.key.itemsize + 1, self.shape.width) if middle[:end] > keys[0])
        upper = Counter({key: container.pop(key) for key in keys if key >= prefix})
        self.prefixes.insert(number + 1, prefix)
        self.containers.insert(number + 1, upper)
        self._burst(number + 1)
        self._burst(number)

    def spill(self, leave: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out the largest containers, as sorted keys and counts, until ``leave`` phrases are left."""
        for number in sorted(range(len(self.containers)), key=lambda i: -len(self.containers[i])):
            container = self.containers[number]
            if self.size <= leave or not container:
                return
            keys = np.array(sorted(container), self.shape.key)
            yield keys, np.fromiter((container[key] for key in keys.tolist()), np.int64, len(keys))
            self.size -= len(container)
            self.containers[number] = Counter()


def _slices(docs: DataFrame) -> DataFrame:
    """Stored rows (slice, lang, total, words, counts, codes): texts of one language as numbers of the slice's own words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, most=SLICE_BYTES):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang)).cast(pa.binary())
                data = b"\n".join(texts.to_pylist()).translate(BYTES).replace(b"\n", b" \n ")
                coded = pc.split_pattern(pa.array([data]).cast(pa.string()), " ").flatten().dictionary_encode()
                words, codes = coded.dictionary, coded.indices.to_numpy()
                real = ~np.isin(np.array(words.to_pylist(), object), ["", "\n"])
                names = np.where(real, np.cumsum(real), 0)  # 0 ends a piece
                codes = names[codes[codes != words.index("").as_py()]].astype(np.uint32)
                counts = np.bincount(codes, minlength=int(real.sum()) + 1)[1:]
                if not len(counts):
                    continue
                yield pa.RecordBatch.from_pylist([{"slice": number, "lang": lang, "total": int(counts.sum()), "words": words.filter(pa.array(real)).to_pylist(), "counts": counts.tolist(), "codes": packed(codes)}],
                                                 schema=pa.schema([("slice", pa.int64()), ("lang", pa.string()), ("total", pa.int64()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("codes", pa.binary())]))
                number += 1

    return cut_lineage(docs.mapInArrow(encode, "slice bigint, lang string, total bigint, words array<string>, counts array<bigint>, codes binary"), "word-slices")


def _keys(batches: Iterator[pa.RecordBatch], shape: Shape) -> Iterator[np.ndarray]:
    """Phrase keys of slices given as (codes, numbers): their words' codes and the frequent ones' numbers."""
    for batch in batches:
        for codes, pairs in zip(batch.column("codes"), batch.column("numbers")):
            own = unpacked(codes.as_py(), np.uint32)
            known = np.zeros(int(own.max(initial=0)) + 1, f"u{shape.width}")
            known[pairs.values.field("code").to_numpy()] = pairs.values.field("number").to_numpy()
            yield from shape.windows(known[own])


def _borders(slices: DataFrame, shape: Shape, parts: int) -> np.ndarray:
    """Keys that divide the phrases in about equal parts, by a few hundred from each step of a few slices.

    They decide which task merges what, never what is counted.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in _keys(batches, shape):
            some = np.random.default_rng(0).choice(keys, min(len(keys), SAMPLED_KEYS), replace=False)
            yield pa.RecordBatch.from_arrays([pa.array([bytes(key) for key in some], pa.binary())], names=["key"])

    keys = sorted(row.key for row in slices.mapInArrow(draw, "key binary").collect())
    return np.unique(np.array([keys[len(keys) * i // parts] for i in range(1, parts)] if keys else [], shape.key))


def _run(part: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    row = {"part": part, "low": keys[0], "keys": packed(keys), "counts": packed(counts)}
    return pa.RecordBatch.from_pylist([row], schema=pa.schema([("part", pa.int32()), ("low", pa.binary()), ("keys", pa.binary()), ("counts", pa.binary())]))


def _open_run(shape: Shape, row: dict) -> tuple[np.ndarray, np.ndarray]:
    return unpacked(row["keys"], shape.key), unpacked(row["counts"], np.int64)


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with their counts added up."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first)


def prefix_counts(shape: Shape, keys: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Counts of all phrases of two words or more that sorted ``keys`` start with.

    Phrases under ``least`` are left out, but for those of the first and last key, which may go on elsewhere.
    """
    words = keys.view(np.uint8).reshape(len(keys), shape.longest, shape.width)
    changed = np.append(True, (words[1:, 0] != words[:-1, 0]).any(axis=1))
    for length in range(2, shape.longest + 1):
        changed[1:] |= (words[1:, length - 1] != words[:-1, length - 1]).any(axis=1)
        starts = np.flatnonzero(changed)
        total = np.add.reduceat(counts, starts)
        wanted = total >= least
        wanted[[0, -1]] = True
        wanted &= words[starts, length - 1].any(axis=1)
        yield [part.tobytes() for part in words[starts[wanted], :length]], total[wanted]


def _phrases(slices: DataFrame, numbers: DataFrame, shape: Shape, least: int) -> DataFrame:
    """Stored rows (phrase, a): every phrase of two words or more that occurs ``least`` times."""
    parts = int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = slices.where(F.rand(seed=0) < SAMPLED_SLICES / max(1, slices.count()))
    borders = _borders(few.join(numbers, "slice").select("codes", "numbers"), shape, parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(shape)

        def spilled(leave: int) -> Iterator[pa.RecordBatch]:
            for keys, counts in trie.spill(leave):
                cuts = [0, *np.searchsorted(keys, borders).tolist(), len(keys)]
                for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        yield _run(part, keys[a:b], counts[a:b])

        for keys in _keys(batches, shape):
            trie.add(keys)
            if trie.size > MOST_PHRASES:
                yield from spilled(MOST_PHRASES // 2)
        yield from spilled(0)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("phrase", pa.binary()), ("a", pa.int64())])
        held, size, most = [], 0, MERGED_AT_ONCE
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if size > most:
                    keys, counts = _merge(*map(np.concatenate, zip(*held)))
                    done = int(np.searchsorted(keys, np.array(row["low"], shape.key)))  # no later run has these
                    if done:
                        for phrases, total in prefix_counts(shape, keys[:done], counts[:done], least):
                            yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.binary()), pa.array(total)], schema=schema)
                    held, size = [(keys[done:], counts[done:])], len(keys) - done
                    most = max(MERGED_AT_ONCE, 2 * size)
                held.append(_open_run(shape, row))
                size += len(held[-1][0])
        if size:
            for phrases, total in prefix_counts(shape, *_merge(*map(np.concatenate, zip(*held))), least):
                yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.binary()), pa.array(total)], schema=schema)

    runs = slices.join(numbers, "slice").select("codes", "numbers").mapInArrow(count, "part int, low binary, keys binary, counts binary")
    dealt = runs.repartitionById(parts, "part").sortWithinPartitions("low")
    counted = dealt.mapInArrow(merge, "phrase binary, a bigint").groupBy("phrase").agg(F.sum("a").alias("a"))
    return cut_lineage(counted.where(F.col("a") >= least), "phrases")


def _with_count(rows: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """``rows`` with the count of the phrase in column ``part``; rows of one common part are spread."""
    sizes = rows.groupBy(part).agg(F.count(F.lit(1)).alias("rows"))
    found = sizes.join(counts.select(F.col("phrase").alias(part), F.col("a").alias(name)), part)
    return join_groups(rows, cut_lineage(found, "part-counts"), part, "rows").drop("rows")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language by how much more often they occur than their parts would together.

    Words are lower-cased from A to Z and phrases end at punctuation.  A phrase of 2 to
    ``longest`` words that occurs ``a`` times, at least ``least``, is cut in two parts of
    ``l`` and ``r`` occurrences; its score is 1000 * a * n / (l * r), rounded down, for the
    cut that scores lowest (the first of equals), and ``n`` is the language's number of words.
    Phrases that only occur inside a longer one are left out.  Columns: lang, rank, phrase,
    a, l, r, n, score; equal scores go by ``a``, then by the phrase.

    A null text is empty and a null language ``und``.  Repeated rows count again, other
    columns are ignored, and without frequent phrases there is no row.
    """
    rows = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"))
    slices = _slices(rows)
    entries = slices.select("slice", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "entry")).select("slice", "lang", (F.col("code") + 1).alias("code"), "entry.words", "entry.counts")
    everywhere = Window.partitionBy("lang", "words")
    frequent = entries.withColumn("a", F.sum("counts").over(everywhere)).where(F.col("a") >= least)
    frequent = cut_lineage(frequent.select("slice", "lang", "code", F.col("words").alias("word"), "a"), "frequent-words")
    # Frequent words come first, so most numbers are small.
    order = ["seldom", "lang", "word"]
    vocabulary = in_ranges(frequent.groupBy("lang", "word").agg(F.max("a").alias("a"), F.max(-F.col("a")).alias("seldom")), [], order)
    vocabulary = cut_lineage(running(vocabulary, [], order, F.lit(1).cast("bigint"), F.sum, "number").select("lang", "word", "a", "number"), "vocabulary")
    # A word's number goes to its entry in every slice.
    named = frequent.select("slice", "lang", "word", "code", F.lit(None).cast("bigint").alias("number")).unionByName(vocabulary.drop("a"), allowMissingColumns=True)
    frequent = named.withColumn("number", F.max("number").over(Window.partitionBy("lang", "word"))).where("slice IS NOT NULL")
    shape = Shape(longest, 4 if vocabulary.count() < 1 << 32 else 8)
    numbers = frequent.groupBy("slice").agg(F.collect_list(F.struct("code", "number")).alias("numbers"))
    phrases = _phrases(slices.select("slice", "codes"), cut_lineage(numbers, "word-numbers"), shape, least)

    words = vocabulary.select(F.unhex(F.lpad(F.hex("number"), 2 * shape.width, "0")).alias("phrase"), "lang", "word", "a")
    counts = cut_lineage(words.select("phrase", "a").unionByName(phrases), "counts")
    length = F.length("phrase")
    inside = phrases.where(length > 2 * shape.width).select("a", F.explode(F.array(F.substring("phrase", F.lit(1), length - shape.width), F.substring("phrase", F.lit(shape.width + 1), length))).alias("phrase"))
    within = inside.groupBy("phrase").agg(F.max("a").alias("within"))
    # Whatever holds a phrase as often as it occurs has a part one word longer than it that does.
    apart = phrases.join(within, "phrase", "left").where("within IS NULL OR within < a").select("phrase", "a")
    cuts = apart.select("phrase", "a", F.explode(F.sequence(F.lit(1), (length / shape.width).cast("int") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.substring("phrase", F.lit(1), F.col("cut") * shape.width)).withColumn("right", F.substring("phrase", F.col("cut") * shape.width + 1, length))
    cuts = cut_lineage(_with_count(cut_lineage(cuts, "cuts"), counts, "left", "l"), "cuts")
    cuts = _with_count(cuts, counts, "right", "r")
    whole = cuts.groupBy("phrase", "a").agg(F.collect_list(F.struct("cut", "l", "r")).alias("cuts"))
    whole = cut_lineage(whole.withColumn("first", F.substring("phrase", 1, shape.width)), "candidates")
    langs = words.select(F.col("phrase").alias("first"), "lang").join(whole.groupBy("first").agg(F.count("a").alias("rows")), "first")
    whole = cut_lineage(join_groups(whole, cut_lineage(langs, "first-words"), "first", "rows").drop("rows", "first"), "candidates")
    sizes = whole.groupBy("lang").agg(F.count("a").alias("rows")).join(slices.groupBy("lang").agg(F.sum("total").alias("n")), "lang")
    whole = join_groups(whole, cut_lineage(sizes, "languages"), "lang", "rows").drop("rows")
    exact = "transform(cuts, c -> struct((1000BD * cast(a as decimal(16,0)) * cast(n as decimal(18,0))) div (cast(c.l as decimal(19,0)) * cast(c.r as decimal(19,0))) as score, c.cut, c.l, c.r))"
    scored = whole.withColumn("best", F.array_min(F.expr(exact))).select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    by_score = [F.desc("score"), F.desc("a")]
    leading = cut_lineage(scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*by_score))).where(F.col("rank") <= top).drop("rank"), "leading")
    spelled = leading.select("phrase", F.explode(F.sequence(F.lit(0), (length / shape.width).cast("int") - 1)).alias("place")).withColumn("one", F.substring("phrase", F.col("place") * shape.width + 1, F.lit(shape.width)))
    spelled = spelled.join(words.select(F.col("phrase").alias("one"), "word"), "one").groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    named = leading.join(spelled, "phrase").withColumn("phrase", F.array_join("words.word", " "))
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*by_score, "phrase")).cast("bigint"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
