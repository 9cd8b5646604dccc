"""Exact dedup, collocations and the prefix trie against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinicstats.llm import collocations, exact_dedup, prefix_trie, ranges

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture()
def many_ranges(spark):
    """Keeps small ranges apart, as large ones would be."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_equal_texts_keep_the_largest_id(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MEAN_CHUNK", 64)
    monkeypatch.setattr(exact_dedup, "MOST_CHUNK", 200)
    draw = random.Random(3)
    long = "".join(draw.choices("abcdé ", k=40_000))
    texts = ["a", "b", "", None, long, long, long[:-1], long[1:], "x" * 5_000, "x" * 5_000, "x" * 5_001, *["copy"] * 40, "A", "a "]
    rows = [(i, text, "other", 0) for i, text in enumerate(texts)] + [(2, "", "other", 1), (None, "b", "other", 1), (None, "alone", "other", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, recipe string, row long").repartition(5)
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    keep = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    expected = sorted(str((i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""], sha256((t or "").encode()).hexdigest())) for i, t, *_ in rows)
    # One byte is too short to tell all chunks apart, so longer identifiers must follow.
    for size in (1, 16):
        assert sorted(str(tuple(r)) for r in exact_dedup.exact_duplicates(docs, identifier_bytes=size).collect()) == expected
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_one_of_repeated_rows_is_kept(spark):
    docs = spark.createDataFrame([(7, "same")] * 4, "doc_id long, text string")
    assert sorted(r.kept for r in exact_dedup.exact_duplicates(docs).collect()) == [False, False, False, True]


def test_chunks_follow_the_content():
    draw = random.Random(8)
    data = bytes(draw.choices(range(256), k=200_000))
    whole, moved = exact_dedup.chunks(data), exact_dedup.chunks(b"more" + data)
    assert b"".join(whole) == data and max(map(len, whole)) <= exact_dedup.MOST_CHUNK and whole[2:] == moved[2:]


def _expected_phrases(rows, least, longest, top):
    """All phrases by plain counting."""
    counts, sizes, inner, found = Counter(), Counter(), set(), defaultdict(list)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(len(words), i + longest) + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    for (lang, *words), a in phrases.items():
        parts = [(lang, *words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1) if j - i < len(words)]
        inner |= {part for part in parts if a >= counts[part]}
    for (lang, *words), a in phrases.items():
        if (lang, *words) not in inner:
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * sizes[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, p.decode(), -a, l, r, sizes[lang], -s) for lang, all_of in found.items() for rank, (s, a, p, l, r) in enumerate(sorted(all_of)[:top], 1))


def test_collocations_match_plain_counting(spark, monkeypatch):
    draw = random.Random(11)
    words = ["a", "b", "Ä", "of", "the", "new", "york", "ß", "x", "\x1c", " y"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", " New York City ", " of the "]) for _ in range(60))
    rows = [(text(), draw.choice(["en", "en", "xx", None, "und"])) for _ in range(120)] + [("The one and only " * 70, "en")] * 3 + [(None, "en"), ("", None), (" ,. ", "zz")]
    docs = spark.createDataFrame([(*r, 0, "other") for r in rows], "text string, lang string, a long, phrase string").repartition(4)
    expected = _expected_phrases(rows, 6, 5, 40)
    assert len(expected) > 80 and sorted(map(tuple, collocations.collocations(docs, least=6, top=40).collect())) == expected
    # Small containers, spills and merges give the same.
    for name, size in {"WORDS_AT_ONCE": 17, "CONTAINER": 20, "MOST_PHRASES": 100, "MERGED_AT_ONCE": 50, "SLICE_BYTES": 2000}.items():
        monkeypatch.setattr(collocations, name, size)
    assert sorted(map(tuple, collocations.collocations(docs, least=6, top=40).collect())) == expected
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_phrase_trie_bursts_and_spills_sorted_runs():
    draw = np.random.default_rng(1)
    shape = collocations.Shape(3, 4)
    trie, whole = collocations.PhraseTrie(shape), Counter()
    for _ in range(4):
        for keys in shape.windows(draw.integers(0, 80, 60_000)):
            trie.add(keys)
            whole.update(keys.tolist())
    assert len(trie.containers) > 2 and max(map(len, trie.containers)) <= collocations.CONTAINER and trie.size == len(whole)
    spilled = Counter()
    for keys, counts in [*trie.spill(trie.size // 2), *trie.spill(0)]:
        assert (keys[1:] > keys[:-1]).all()
        spilled.update(dict(zip(keys.tolist(), counts.tolist())))
    assert spilled == whole and trie.size == 0


def _expected_trie(rows, extra=()):
    talks = defaultdict(list, {c: [] for c in extra})
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, leaves, saved = defaultdict(list), defaultdict(list), Counter(), Counter()
    for conv, turns in sorted(talks.items()):
        said = tuple(t[2:] for t in sorted(turns))
        ends[said].append(conv)
        for k in range(len(said) + 1):
            members[said[:k]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    for node, convs in members.items():
        for k in range(len(node) + 1):
            leaves[node[:k]] += node not in children
            saved[node[:k]] += (len(convs) - 1) * len(WORD.findall(node[-1][1])) if node else 0
    return sorted(str((m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n], sha256(",".join(map(str, ends[n])).encode()).hexdigest())) for n, m in members.items())


def test_prefix_trie_matches_brute_force(spark, many_ranges):
    # Made-up chat turns.
    draw = random.Random(6)
    rows = [(c, t, "user" if t % 2 else None, draw.choice(["hi there", "what now", None, ""])) for c in range(60) for t in range(draw.randint(1, 7))]
    rows += [(c, t, "user", f"step {t}") for c in (100, 101, 102) for t in range(90)] + [(100, 90, "user", "the end")]
    rows += [(200, None, "user", "first"), (200, 0, "user", "second"), (None, 0, "user", "nobody"), *[(300 + i, 0, "user", "one very common line") for i in range(50)]]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, node string, depth long").repartition(4)
    assert sorted(str(tuple(r)) for r in prefix_trie.prefix_trie(turns).collect()) == _expected_trie(rows)
    silent = spark.createDataFrame([(-5,), (3,), (None,), (900,)], "conv_id long")
    assert sorted(str(tuple(r)) for r in prefix_trie.prefix_trie(turns, silent).collect()) == _expected_trie(rows, (-5, 900))
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
    assert [tuple(r)[:7] for r in prefix_trie.prefix_trie(turns.limit(0), silent.where("conv_id = 3")).collect()] == [(3, 0, None, 1, 0, 1, 0)]


def test_running_totals_cross_ranges(spark, many_ranges):
    rows = spark.createDataFrame([("big", i) for i in range(3_000)] + [(f"s{i}", i) for i in range(50)], "name string, place long").repartition(6)
    ranged = ranges.in_ranges(rows, ["name"], ["place"])
    assert ranged.where("name = 'big'").select("range").distinct().count() > 2
    totals = ranges.running(ranged, ["name"], ["place"], F.col("place"), F.sum, "total").where("name = 'big'").collect()
    assert all(r.total == r.place * (r.place + 1) // 2 for r in totals) and len(totals) == 3_000


@pytest.mark.parametrize("rows", [0, 7, 5_000])
def test_large_groups_are_joined_apart(spark, rows):
    table = spark.range(rows).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"), F.col("id").alias("row"))
    sizes = table.groupBy("key").agg(F.count("row").alias("size"), F.min("row").alias("first"))
    got = ranges.join_groups(table, sizes, "key", "size").collect()
    assert sorted(r.row for r in got) == list(range(rows)) and all(r.first == r.key for r in got)
