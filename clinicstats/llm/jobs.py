"""Named jobs on the stored text tables: one function per job, each taking ``(spark, data_dir)``.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicstats.llm import collocations, exact_dedup, jaccard_join, language_id, passage_dedup, secret_scan, sentencepiece_codec, source_mix, token_counts, url_filter, vector_search, winnowing
from clinicstats.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    return sentencepiece_codec.round_trip_digests(read_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), limit=512)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowing fingerprints of every document, tested against half-exchanged texts."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return winnowing.compare_with_edits(read_table(spark, data_dir, "documents"), partitions)


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document."""
    return source_mix.mix_report(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth stored one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.search(vector_search.build_index(vectors, k=20), vectors.where("vec_id % 20 = 0"), k=20)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document, counted by kind."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"), columns=["doc_id"])

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{secret_scan.KINDS[kind][0]}")

    named = F.filter("secrets", lambda s: s["kind"] != secret_scan.OPAQUE)
    copied = F.size(F.filter("secrets", lambda s: s["copied"])).alias("n_copied")
    return found.select("doc_id", *map(count, range(3)), F.sha2(secret_scan.span_text(named), 256).alias("base_sha256"), secret_scan.span_text(F.col("secrets")).alias("spans"), copied)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL; pages that a rule decides are the labelled examples."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    decided = url_filter.fitting_rule(url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url")))["verdict"]
    return url_filter.filter_pages(pages, url_filter.UrlModel(pages.withColumn("blocked", decided == "block")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left of every document after passages that an earlier one has are removed."""
    kept = passage_dedup.remove_repeated(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
