"""Every stage of the corpus pipeline on made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, place int, _place int, secrets string, lang_pred string, hash long"
# Made-up credentials.
KEY = "AKIA" + "Q" * 16


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    parts = {"xx": ["ka", "to", "mi", "ra", "su"], "yy": ["sch", "ung", "ein", "der", "ich"]}
    text = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(n))
    texts = [(text(lang, 60), lang) for lang in parts for _ in range(15)]
    texts += [(texts[0][0], "xx"), (texts[1][0] + " " + text("xx", 2), None), (text("xx", 40_000), "xx"), (None, "xx"), ("", None), ("12 34", "yy"), (f"{texts[20][0]} {KEY} end", "yy")]
    made = [(i, t, lang, None if i % 7 == 0 else f"s{i % 3}", None if t is None else len(t), "d", 5, 6, "mine", "zz", i) for i, (t, lang) in enumerate(texts)]
    return made + [made[3], (None, text("yy", 30), "yy", None, None, "d", 5, 6, "mine", "zz", 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _sorted(table):
    return sorted((tuple(r) for r in table), key=str)


def test_languages(spark, docs, rows):
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert _sorted(kept.collect()) == _sorted(r for r in rows if any(c.isalpha() for c in r[1] or ""))


def test_near_duplicates(spark, docs, rows):
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    gone = {30, 31, 36}  # a copy, a near copy, and a text that only adds a key
    assert kept.columns == docs.columns
    assert _sorted(kept.collect()) == _sorted({r for r in rows if r[0] not in gone})


def test_secrets(spark, docs, rows):
    got = {r.doc_id: r for r in corpus_pipeline.blot_out_secrets(spark, docs, "").collect() if r.doc_id is not None}
    assert KEY not in got[36].text and got[36].n_chars == len(got[36].text) and got[36].text.endswith("[secret] end")
    assert all(tuple(got[r[0]]) == r for r in rows if r[0] not in (None, 36))


def test_mix(spark, docs, rows):
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)
    assert {r.source for r in mixed.select("source").distinct().collect()} == {None, "s0", "s1", "s2"}


def test_encoding_and_empty_tables(spark, docs):
    encoded = corpus_pipeline.encode(spark, docs, "")
    assert encoded.count() == docs.count()
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_the_whole_pipeline(spark, docs, scratch):
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    done = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in done.collect()} <= {None, *range(30), 32} and done.count() > 20
