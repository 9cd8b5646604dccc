"""Prepares the ``documents`` table for training, stage by stage.

Documents without a recognisable language go, one of each group of near duplicates stays,
secrets are blotted out, sources are mixed to their target weights, and the mix is encoded.
Every stage takes (spark, docs, data_dir); its result is stored and read as the next one's
``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicstats.llm import jaccard_join, language_id, secret_scan, sentencepiece_codec, source_mix
from clinicstats.sources.tables import cut_lineage, read_table


def _whole(docs: DataFrame) -> Column:
    """Every column of ``docs`` as one, so that no stage touches a caller's column by its name."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which a language is recognised; those without text or letters go.

    Languages are learned from the table's own labels.  Without any label no language can
    be told, and no document stays.  Repeated rows are judged alike.
    """
    model = language_id.fit_languages(docs)
    judged = language_id.identify(docs.select(_whole(docs), "text"), model)
    return judged.where(F.col("lang_pred") != language_id.UNDETERMINED).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    Of rows that share an id one stays; rows without an id can't be told apart and all stay.
    Documents without words are no one's duplicates.
    """
    groups = jaccard_join.near_duplicates(docs)
    stay = groups.where("doc_id = component_id").select("doc_id").distinct()
    rows = docs.select(_whole(docs), "doc_id", F.xxhash64("text").alias("hash"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("hash"))
    named = rows.join(stay.hint("merge"), "doc_id", "left_semi").withColumn("place", place).where("place = 1")
    return named.select("doc.*").unionByName(docs.where("doc_id IS NULL"))


def blot_out_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a placeholder for every secret; ``n_chars`` follows the text."""
    found = secret_scan.find_secrets(docs.select(_whole(docs), "text", "source", "doc_id"), columns=["doc"])
    found = found.withColumn("text", secret_scan.redact(F.col("doc.text"), F.col("secrets")))
    changed = {"text": F.col("text"), "n_chars": F.when(F.size("secrets") > 0, F.length("text").cast("bigint")).otherwise(F.col("doc.n_chars"))}
    return found.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as their source's weight asks for, shuffled into shards."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document of the mix."""
    return sentencepiece_codec.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("secret scans", blot_out_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, each one's result stored in the session's shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
