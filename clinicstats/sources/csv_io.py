"""CSV input and spreadsheet-ready CSV reports.

Loading binds fields by position to a fixed schema (never inferred); bad
cells become NULL and the row stays.  Saving writes a report as one CSV
file that spreadsheet programs open directly: a byte-order mark, a header,
CR LF line ends, NULL as an empty field, quotes only where needed, rows in
the report's order.  Tasks write the file; nothing passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicstats.sources.tables import RECORD_SCHEMA

BOM = "﻿"

_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_registrations(spark: SparkSession, path: str) -> DataFrame:
    """Read registration CSV (a file, folder or glob) with a header into the record schema."""
    return (
        spark.read.schema(RECORD_SCHEMA)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Save a table of any size as CSV files under ``<root>/<name>``, replacing that folder; returns the folder."""
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return path


def _csv_field(text: Column) -> Column:
    """``text`` as a CSV field: NULL is empty, quotes only where a comma, quote or line break needs them."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(F.coalesce(text, F.lit("")))


def write_report(df: DataFrame, root: str, name: str) -> str:
    """Save a small, ordered report under ``<root>/<name>``, replacing that folder only; returns the folder.

    The folder gets one CSV file.  Its lines are written as text, since Spark's
    CSV writer changes line breaks inside fields.  One task folds the report's
    partitions, the header first and the rows in their order.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{name}"
    header = spark.range(1).select(F.concat(F.lit(BOM), F.concat_ws(",", *[_csv_field(F.lit(c)) for c in df.columns])).alias("line"), F.lit(-1).cast("bigint").alias("place"))
    lines = df.select(F.concat_ws(",", *[_csv_field(F.col(f"`{c}`").cast("string")) for c in df.columns]).alias("line"), F.monotonically_increasing_id().alias("place"))
    header.union(lines).coalesce(1).sortWithinPartitions("place").select("line").write.mode("overwrite").option("lineSep", "\r\n").text(path)
    # Spreadsheet programs go by the extension, which Spark's text writer can't choose.
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for part in files.globStatus(hadoop.Path(path, "part-*.txt")):
        written = part.getPath()
        files.rename(written, hadoop.Path(path, written.getName().removesuffix(".txt") + ".csv"))
    return path


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV file(s) of a report folder as (line_no, line), split on CR LF outside quotes.

    Each file is read whole (reports are small single files) so the line
    numbers follow the file.
    """
    files = spark.read.option("pathGlobFilter", "*.csv").text(folder, wholetext=True)
    line = r'((?:[^"\r]++|"[^"]*+"|\r(?!\n))*+)\r\n'
    lines = files.select(F.posexplode(F.regexp_extract_all("value", F.lit(line), F.lit(1))).alias("pos", "line"))
    return lines.select((F.col("pos") + 1).cast("int").alias("line_no"), "line")


def count_report_rows(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """(report, rows): data rows in each saved report folder, read back in one pass."""
    paths = [f"{root.rstrip('/')}/{n}" for n in names]
    # Only rows are counted, so one string column is declared and no schema
    # is inferred (that would cost an extra pass over the files).
    rows = (
        spark.read.schema("first_field string")
        .option("pathGlobFilter", "*.csv")
        .option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .csv(paths)
    )
    per = rows.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1).alias("report")
    ).groupBy("report").agg(F.count(F.lit(1)).alias("rows"))
    known = spark.createDataFrame([(n,) for n in names], "report string")
    return known.join(per, "report", "left").select(
        "report", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
