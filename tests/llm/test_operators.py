"""Operators on documents against brute force, on made-up rows with nulls, repeats and odd texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinicstats.llm import components, jaccard_join, jobs, language_id, passage_dedup, ranges, secret_scan, source_mix, url_filter, vector_search, winnowing
from clinicstats.sources.tables import cut_lineage

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random ones, near and exact copies, shared passages, and odd rows."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(400)]
    shared = " ".join(draw.choices(words, k=70))
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 160))) for _ in range(60)]
    for text in list(texts[:30]):
        copy = text.split()
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        texts.append("\t ".join(copy).upper() if draw.random() < 0.3 else " ".join(copy))
    texts += [f"{a} {shared} {b}" for a, b in zip(texts[:8], texts[8:16])]
    made = [(i, text, f"s{i % 4}") for i, text in enumerate(texts)]
    return made + [made[3], made[3], (500, None, None), (501, "", "s1"), (502, " \n ", "s1"), (503, "one", "s2"), (504, "ONE", "s2")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, source string, key string, n long").repartition(3)


def test_near_duplicates_match_brute_force(docs, rows):
    sets = []
    for _, text, _ in rows:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    links = [[j for j, b in enumerate(sets) if i != j and a and 100 * len(a & b) >= 75 * len(a | b)] for i, a in enumerate(sets)]
    for _ in rows:
        root = [min([root[i], *(root[j] for j in near)], key=lambda r: (rows[r][0], r)) for i, near in enumerate(links)]
    expected = sorted((rows[i][0], len(sets[i]), rows[root[i]][0], len(links[i])) for i in range(len(rows)))
    assert sorted(map(tuple, jaccard_join.near_duplicates(docs, cell_bits=16).collect())) == expected
    assert any(len(near) > 1 for near in links)


def test_large_groups_are_compared_in_blocks(docs, rows, monkeypatch):
    whole = sorted(map(tuple, jaccard_join.near_duplicates(docs, cell_bits=16).collect()))
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 1)
    monkeypatch.setattr(jaccard_join, "SHARE_SETS", 2)
    monkeypatch.setattr(ranges, "LARGE_GROUPS", 3)  # some groups are spread, others aren't
    assert sorted(map(tuple, jaccard_join.near_duplicates(docs, cell_bits=4).collect())) == whole


def test_only_sets_with_possible_partners_are_kept_however_many_shingles_recur(spark):
    # Made-up texts: each shares a passage with the one before and after it, but only the added ones are near copies.
    passages = [" ".join(f"p{i}x{k}" for k in range(10)) for i in range(3000)]
    texts = [" ".join([passages[i], *(f"t{i}y{k}" for k in range(60)), passages[(i + 1) % 3000]]) for i in range(3000)]
    texts += [texts[7] + " end", texts[9], texts[9]]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    kept = {r.id for r in jaccard_join._sets(docs, 4).where("shingles IS NOT NULL").collect()}
    assert {7, 3000} <= kept and len(kept) < 300
    # A sketch of 16 cells tells no shingles apart: links stay the same.
    got = {r.id: (r.component_id, r.n_links) for r in jaccard_join.near_duplicates(docs, "id", cell_bits=4).where("n_links > 0").collect()}
    assert got == {7: (7, 1), 3000: (7, 1), 9: (9, 2), 3001: (9, 2), 3002: (9, 2)}


def test_large_groups_are_copied_to_few_tasks(spark):
    # Made-up sets: one group of 1200 near copies.
    rows = [(b"0000", b"%04d" % i, 40, 1, [*range(39), 100 + i]) for i in range(1200)]
    members = spark.createDataFrame(rows, "root binary, key binary, n long, copies long, shingles array<long>")
    blocks = jaccard_join._blocks(members)
    assert blocks.count() == 1200
    links = blocks.groupBy("task").applyInPandas(jaccard_join._compare, "a binary, b binary, links bigint").collect()
    assert {(r.b, r.links) for r in links} == {(b"0000", 1199)} and len(links) == 1200


def test_stored_steps_leave_no_shuffle_files(spark):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    held = lambda: tracker.shuffleStatuses().size()
    before, setting = held(), spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    stored = [cut_lineage(spark.range(1000).repartition(4, "id"), "test") for _ in range(3)]
    assert held() <= before and {s.count() for s in stored} == {1000}
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == setting


def test_components_of_hubs_chains_and_pairs(spark, monkeypatch):
    monkeypatch.setattr(ranges, "LARGE_GROUPS", 3)
    hub = [(1000, i) for i in range(1001, 1400)]
    chain = [(i, i + 1) for i in range(20)]
    links = spark.createDataFrame([*hub, *chain, (20, 1399), (5000, 4000), (4000, 5000), (7, 7), (9000, 9000)], "a long, b long")
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    assert got == {**dict.fromkeys([*range(21), *range(1000, 1400)], 0), 4000: 4000, 5000: 4000}
    assert components.connected_components(links.limit(0)).count() == 0


def test_passages_match_brute_force(docs, rows):
    words = [WORD.findall(text or "") for _, text, _ in rows]
    first: dict = {}
    for (i, _, _), w in zip(rows, words):
        for k in range(len(w) - 49):
            first[tuple(w[k : k + 50])] = min(i, first.get(tuple(w[k : k + 50]), i))
    expected = []
    for (i, _, _), w in zip(rows, words):
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(50)}
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = sorted(map(tuple, passage_dedup.remove_repeated(docs, cell_bits=16).collect()))
    assert got == sorted(expected) and sum(r[2] for r in got) > 100


@pytest.mark.parametrize("partitions", [1, 2, 3, 8])
def test_passages_are_removed_however_documents_are_dealt(spark, partitions):
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [passage, f"before {passage} after", "short", None, "", *[f"{passage} {i}" for i in range(3)]]
    docs = spark.createDataFrame([*enumerate(texts), (None, passage)], "doc_id long, text string").repartitionByRange(partitions, "doc_id")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passage_dedup.remove_repeated(docs, cell_bits=16).collect()}
    assert got[0] == got[None] == (60, 0, passage) and got[1] == (62, 60, "before after") and got[3] == got[4] == (0, 0, "")
    assert got[5] == (61, 60, "0") and got[7] == (61, 60, "2")
    assert passage_dedup.remove_repeated(docs.limit(0), cell_bits=16).count() == 0


def test_mix_reaches_its_targets_and_repeats(docs):
    report = source_mix.mix_report(docs)
    got = report.collect()
    assert sorted(map(str, got)) == sorted(map(str, source_mix.mix_report(docs.repartition(7)).collect()))
    assert all(r.taken <= 3 * r["size"] for r in got) and len(got) == docs.count()
    by_target = {}
    for r in got:
        by_target.setdefault((r.source_size, r.target), []).append(r.taken)
    for (size, target), taken in by_target.items():
        assert target <= 3 * size and abs(sum(taken) - target) <= 0.1 * max(target, 50)
    assert source_mix.mixed_documents(docs).count() == sum(len(r.shards) for r in got)
    assert source_mix.mixed_documents(docs).columns == docs.columns


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    assert got["a"] == 30 and got[None] == 0 and abs(got["b"] - 1980 * 2 / 3) < 1e-6 and abs(got["c"] - 1980 / 3) < 1e-6


def test_shards_share_out_every_block(spark):
    quotas = {"a": 5000, "b": 37, "c": 0, None: 801}
    table = spark.createDataFrame(list(quotas.items()), "source string, blocks long")
    got = {r.source: r.by_shard for r in source_mix.split_over_shards(table, levels=3).collect()}
    assert {s: sum(b) for s, b in got.items()} == quotas
    sizes = np.sum(list(got.values()), axis=0)
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 3


def test_secrets_are_found_judged_and_blotted_out(spark):
    # Made-up credentials.
    live, example = "Zx9" + "q7Lm2Kp0Rt5Vw8Yb3Nc6Hd1", "Ab1" + "c2D3e4F5g6H7i8J9k0L1m2N3"
    texts = [
        (0, "é PASSWORD: 'hunter22' and api-key = no, apikey=abc, token = 0123456789abcdef0123456789", "a"),
        (1, f"key {live} here", "a"), *[(i, f"key {example} here", f"o{i}") for i in range(2, 9)],
        (9, "AKIA" + "B" * 16 + " AKIA123 password: token = abcdefgh", "b"), (10, None, None), (11, "", "b"),
    ]
    found = secret_scan.find_secrets(spark.createDataFrame(texts, "doc_id long, text string, source string"))
    got = {r[0]: r[1:] for r in found.select("doc_id", secret_scan.span_text(F.col("secrets")), secret_scan.redact(F.col("text"), F.col("secrets"))).collect()}
    assert got[0] == ("assign:2:21,assign:53:87,hex:61:87", "é [secret]' and api-key = no, apikey=abc, [secret]")
    assert got[1] == (f"opaque:4:{4 + len(live)}", "key [secret] here")
    assert got[2] == ("", f"key {example} here") and got[9][0] == "access:0:20" and got[10] == ("", None) and got[11] == ("", "")


def test_secrets_are_counted_by_kind(spark, scratch):
    # Made-up credentials.
    texts = [(0, "token=abcdefgh secret: hunter22", "a"), (1, "AKIA" + "B" * 16, "a"), (2, "0123456789ab" * 2, "b"), (3, None, None)]
    spark.createDataFrame(texts, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in jobs.document_secrets(spark, scratch).collect()}
    assert got == {0: (2, 0, 0), 1: (0, 1, 0), 2: (0, 0, 1), 3: (0, 0, 0)}


def test_a_secret_in_many_texts_of_one_owner_is_live(spark):
    # Made-up credentials.
    opaque, named = "Zx9" + "q7Lm2Kp0Rt5Vw8Yb3Nc6Hd1", "AKIA" + "B" * 16
    texts = spark.createDataFrame([(i, f"key {opaque} or {named}", "a") for i in range(25)], "doc_id long, text string, source string")
    found = secret_scan.find_secrets(texts).select(F.transform("secrets", lambda s: s["copied"]).alias("copied"), secret_scan.redact(F.col("text"), F.col("secrets")).alias("text"))
    assert [tuple(r) for r in found.collect()] == [([False, False], "key [secret] or [secret]")] * 25


def test_a_value_of_one_owner_that_few_others_copied_is_live(spark):
    # Made-up credential: 100 repositories of one owner, one each of five others.
    value = "Zx9" + "q7Lm2Kp0Rt5Vw8Yb3Nc6Hd1"
    texts = [(i, value, "a" if i < 100 else f"o{i}") for i in range(105)]
    found = secret_scan.find_secrets(spark.createDataFrame(texts, "doc_id long, text string, source string"))
    assert found.where("size(secrets) = 1").count() == 105
    spread = secret_scan.find_secrets(spark.createDataFrame(texts[95:], "doc_id long, text string, source string"))
    assert spread.where("size(secrets) = 0").count() == 10
    assert secret_scan.find_secrets(spark.createDataFrame(texts[95:], "doc_id long, text string, source string"), live_share=1.0).where("size(secrets) = 1").count() == 10


def test_secrets_match_plain_patterns(spark):
    # Made-up texts, dense with almost-secrets.
    draw = random.Random(11)
    pieces = ["password", "Token", "api_key", "apikey", "secret", "passwd", '"', "'", " ", "  ", ":", "=", "AKIA", "AKIA" + "Q7" * 8, "ab12" * 6, "ab12" * 5, "hunter22", "x", "-", "é", "\U0001f600", "\n", "Zx9q7Lm2Kp0Rt5Vw8Yb3Nc6Hd1", "F", "0"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(400)]
    texts += ["", None, "token=abcdef " * 20_000, "x" * 300_000, texts[5], texts[5]]
    plain = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }

    def expected(text):
        named = [(m.start(), n, m.end()) for n, (p, group, least) in enumerate(plain.values()) for m in re.finditer(p, text, re.A) if len(m[group]) >= least]
        runs = [m for m in re.finditer(r"[A-Za-z0-9+/_-]+", text) if len(m[0]) >= 24 and all(re.search(c, m[0]) for c in ("[a-z]", "[A-Z]", "[0-9]"))]
        apart = [(m.start(), 3, m.end()) for m in runs if not any(a < m.end() and m.start() < b for a, _, b in named)]
        return sorted(named + apart)

    docs = spark.createDataFrame([(i, t, "one", "kept") for i, t in enumerate(texts)], "doc_id long, text string, source string, row string").repartition(5)
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.secrets] for r in secret_scan.find_secrets(docs, columns=["doc_id", "row"]).where("row = 'kept'").collect()}
    assert got == {i: expected(t or "") for i, t in enumerate(texts)}
    assert sum(map(len, got.values())) > 20_500
    assert secret_scan.find_secrets(docs.limit(0)).columns == ["doc_id", "text", "source", "row", "secrets"]
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_urls(spark):
    urls = ["http://a.org/x", "https://Sub.Example.org/es/1?x", "http://example.org/en/12", "http://com/de/", "x.com/fr/", None, "a://b://c/d", "http://notorg/", "http://org"]
    train = spark.createDataFrame([(f"http://s{i}.{t}/{'9' * 12 if t == 'bad' else 'page'}", t == "bad") for i in range(60) for t in ("bad", "good")], "url string, blocked boolean")
    model = url_filter.UrlModel(train.where("url NOT LIKE 'http://s1%'"))
    held_out = train.where("url LIKE 'http://s1%'").select("url", F.col("blocked").cast("string").alias("page_id"))
    assert {(r.page_id, r.verdict) for r in url_filter.filter_pages(held_out, model).collect()} == {("true", "block"), ("false", "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.filter_pages(pages, url_filter.UrlModel(train.limit(0))).collect()}
    assert got[0] == ("a.org", "/x", "org/", "allow") and got[1] == ("sub.example.org", "/es/1", "example.org/es/", "block")
    assert got[2][2:] == ("example.org/en/1", "block") and got[3][2:] == ("com/de/", "block")
    assert got[4] == got[5] == ("", "", None, "allow") and got[6][:2] == ("b:", "//c/d") and got[7][2] is got[8][2] is None


def test_url_model_counts_all_suffixes_and_draws_by_row(spark):
    made = [(f"http://a.s{i % 300}/{i}", i % 2 == 0) for i in range(2000)] + [("http://a.com/", True)] * 1000
    train = spark.createDataFrame(made, "url string, blocked boolean")
    suffixes = {r.suffix: r.suffix_urls for r in url_filter.UrlModel(train, max_urls=300).suffixes.collect()}
    assert len(suffixes) == 301 and suffixes["com"] == 1000 / 3000 and abs(sum(suffixes.values()) - 1) < 1e-9
    drawn = {r.url: r.copies for r in url_filter.draw_rows(train.withColumnRenamed("blocked", "label"), 0.1).collect()}
    assert drawn["http://a.com/"] in (100, 101) and 240 < sum(drawn.values()) < 360


def test_fingerprints_keep_their_guarantee():
    draw = random.Random(1)
    text = lambda n: "".join(draw.choices("abcdefg ", k=n))
    passage = text(winnowing.K + winnowing.WINDOW - 1)
    for _ in range(50):
        left, right = (winnowing.winnow(text(draw.randint(0, 300)) + passage + text(draw.randint(0, 300)))[0] for _ in range(2))
        assert len(np.intersect1d(left, right))
    hashes, places = winnowing.winnow("ab" * 500)
    assert len(hashes) == len(places) and (np.diff(places) > 0).all() and places[0] > 0  # equal hashes: the rightmost
    assert winnowing.likeness(*[winnowing.winnow("")[0]] * 2) == 1 and len(winnowing.winnow("x")[0]) == 1


def test_short_texts_share_a_hash_with_their_half():
    draw = random.Random(4)
    text = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    for n in range(2 * winnowing.K - 1, 200):
        for _ in range(5):
            own = text(n)
            edited = winnowing.edited_text(own, text(draw.randint(0, 300)))
            assert winnowing.likeness(winnowing.winnow(own)[0], winnowing.winnow(edited)[0]) > 0


def test_edited_texts_follow_descending_ids(docs, rows):
    import hashlib

    texts = [t for _, _, t in sorted((-i, t or "", t or "") for i, t, _ in rows)]
    edited = [winnowing.edited_text(a, b) for a, b in zip(texts, texts[1:] + texts[:1])]
    got = winnowing.compare_with_edits(docs, partitions=5).collect()
    assert sorted(r.edited_sha256 for r in got) == sorted(hashlib.sha256(e.encode()).hexdigest() for e in edited)
    assert winnowing.compare_with_edits(docs.limit(0), partitions=5).count() == 0


def test_language_is_learned_from_labelled_texts(spark):
    draw = random.Random(2)
    syllables = {"xx": ["ka", "to", "mi", "ra"], "yy": ["sch", "ung", "ein", "der"], "zz": ["eau", "oix", "ent", "que"]}
    text = lambda lang, n: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(n))
    labelled = spark.createDataFrame([(i, text(lang, 40), lang) for i in range(40) for lang in syllables] + [(900, None, "xx"), (901, "a", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(labelled)
    tests = [(i, text(lang, 8), lang) for i in range(50) for lang in syllables] + [(1, None, "und"), (2, "12 !?", "und"), (3, "", "und")]
    got = language_id.identify(spark.createDataFrame(tests, "score long, text string, lang string"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97 and all(0 <= r.score <= 1 for r in got)
    nothing = language_id.fit_languages(labelled.limit(0))
    assert {r.lang_pred for r in language_id.identify(labelled, nothing).collect()} == {"und"}


def test_a_tiny_sample_learns_every_language(spark):
    texts = {"xx": "kato mira", "yy": "schung einder", "zz": "eauoix entque"}
    common = [(None, texts["xx"] * 9, "xx")] * 30_000
    labelled = spark.createDataFrame(common + [(1, texts[lang] * 9, lang) for lang in ("yy", "zz") for _ in range(20)], "doc_id long, text string, lang string")
    # Rows that share an id and text are drawn one by one.
    model = language_id.fit_languages(labelled, max_documents=60)
    assert model.languages == ["xx", "yy", "zz"]
    tests = spark.createDataFrame([(lang, text) for lang, text in texts.items()] + [("xx", texts["xx"] * 20_000)], "lang string, text string")
    assert all(r.lang == r.lang_pred for r in language_id.identify(tests, model).collect())
    assert language_id.identify(tests.limit(0), model).count() == 0


def test_vector_search_recall_and_odd_vectors(spark):
    draw = np.random.default_rng(3)
    made = draw.normal(size=(700, 16)) * draw.uniform(0.5, 2, (700, 1))
    made[100:140] = made[100]  # equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.search(vector_search.build_index(vectors, k=20), vectors.where("vec_id % 20 = 0"), k=20).collect()
    hits = 0
    for query in range(0, 700, 20):
        scores = made @ made[query]
        best = [i for i in sorted(range(700), key=lambda i: (-round(scores[i], 9), i)) if i != query][:20]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in mine] == list(range(1, 21)) and all(abs(s - scores[i]) < 1e-9 for _, i, s in mine)
        hits += len(set(best) & {i for _, i, _ in mine})
    assert hits >= 0.9 * 35 * 20 and len(found) == 35 * 20


def _recall(spark, made, k=20):
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(made)], "vec_id long, embedding array<double>, node int")
    found = vector_search.search(vector_search.build_index(vectors, k=k), vectors.where("vec_id % 20 = 0"), k=k).collect()
    hits = total = 0
    for query in range(0, len(made), 20):
        scores = made @ made[query]
        scores[query] = -np.inf
        mine = {r.vec_id for r in found if r.query_id == query}
        assert len(mine) == min(k, len(made) - 1)
        hits += len(mine & set(np.argsort(-scores, kind="stable")[:k].tolist()))
        total += len(mine)
    return hits / total


def test_vectors_of_uneven_length_in_several_shards(spark, monkeypatch):
    draw = np.random.default_rng(5)
    made = draw.normal(size=(3000, 24)) * np.exp(draw.normal(0, 1.5, (3000, 1)))
    assert _recall(spark, made) >= 0.9
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 800)
    assert _recall(spark, made) >= 0.9


def test_small_tables_return_every_candidate(spark):
    draw = np.random.default_rng(7)
    for _ in range(3):  # tight groups, which a graph can leave apart
        made = np.repeat(draw.normal(size=(3, 8)), 5, axis=0) + draw.normal(0, 1e-3, (15, 8))
        assert _recall(spark, made) == 1


def test_every_vector_can_be_reached():
    draw = np.random.default_rng(9)
    for n in (1, 2, 15, 300):
        for _ in range(20):
            made = (np.repeat(draw.normal(size=(3, 6)), -(-n // 3), axis=0)[:n] + draw.normal(0, 1e-3, (n, 6))).astype(np.float32)
            graph = vector_search.build_graph(made)
            known = np.zeros(n, bool)
            vector_search._reached(graph, known, np.array([vector_search.central(made)]))
            assert known.all()


def test_an_empty_index_has_no_neighbours(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert vector_search.search(vector_search.build_index(vectors.limit(0), k=3), vectors, k=3).count() == 0
