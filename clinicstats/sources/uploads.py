"""Parsing raw clinic upload lines into registration records.

Clinics upload CSV files that land one physical line per row
(``upload_id, file_name, line_no, line, received_at``).  Each line is parsed
on the executors with Spark's CSV parser (``from_csv``): fields bind by
position to the ten record columns, quoted fields may hold commas and
doubled quotes, missing fields are NULL and extra fields are dropped.  Cells
that do not hold the right kind of text become NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicstats.sources.tables import RECORD_COLUMNS

_TEXT_SCHEMA = ", ".join(f"{c} string" for c in RECORD_COLUMNS)
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Integer and plain decimal text (Java regular expressions).
INTEGER_TEXT = "^[+-]?[0-9]+$"
DECIMAL_TEXT = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def integer_cell(c: Column, to: str) -> Column:
    """Integer text (no sign other than +/-, no spaces) as ``to``; else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(to))


def fee_cell(c: Column) -> Column:
    """Decimal text rounded half up to two places; else NULL."""
    return F.when(c.rlike(DECIMAL_TEXT), F.round(c.try_cast("decimal(38,10)"), 2).try_cast("decimal(12,2)"))


def parse_upload_lines(uploads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed registration row per data line, with its upload_id and line_no.

    A trailing carriage return is removed first; line 1 of each upload (the
    header, whatever it holds) and lines then empty are skipped.  Lines
    uploaded twice give two rows.  Columns of ``uploads`` named in ``keep`` follow.
    """
    line = F.regexp_replace("line", "\r$", "")
    data = uploads.select("upload_id", "line_no", line.alias("_line"), "received_at", *keep).where(
        (F.col("line_no") != 1) & (F.col("_line") != "")
    )
    return data.select("upload_id", "line_no", "received_at", *keep, F.from_csv("_line", _TEXT_SCHEMA, _CSV_OPTIONS).alias("f")).select(
        "upload_id", "line_no", *_typed_fields(), "received_at", *keep
    )


def _typed_fields() -> list[Column]:
    """The record columns from the text fields of ``f``."""
    f = {c: F.col(f"f.{c}") for c in RECORD_COLUMNS}
    return [
        integer_cell(f["record_id"], "bigint").alias("record_id"),
        f["patient_id"].alias("patient_id"),
        f["patient_name"].alias("patient_name"),
        f["gender"].alias("gender"),
        integer_cell(f["age"], "int").alias("age"),
        f["department"].alias("department"),
        f["doctor"].alias("doctor"),
        fee_cell(f["registration_fee"]).alias("registration_fee"),
        f["is_first_visit"].alias("is_first_visit"),
        f["registration_time"].alias("registration_time"),
    ]


def write_upload_files(uploads: DataFrame, root: str) -> None:
    """Store every upload as one CSV file under ``root``, its lines in order and unchanged.

    One task writes a whole file, so ``root/upload_id=<id>`` holds exactly one.
    """
    lines = uploads.select("upload_id", "line_no", "line").repartition("upload_id").sortWithinPartitions("upload_id", "line_no")
    lines.select("upload_id", "line").write.mode("overwrite").partitionBy("upload_id").option("lineSep", "\n").text(root)


def load_upload_files(spark: SparkSession, root: str) -> DataFrame:
    """Registrations from the stored upload files, with the record schema.

    A file's header is skipped, whatever it holds.  Lines are read whole and
    parsed one by one, so a quote that stays open ends with its line.
    """
    reader = spark.read.schema("line string").option("header", "true").option("lineSep", "\n")
    # With a separator that no line holds and without quotes, the only field is the line.
    whole = reader.option("sep", "\u0001").option("quote", "").option("maxCharsPerColumn", "-1").csv(f"{root}/*")
    line = F.regexp_replace("line", "\r$", "")
    lines = whole.select(line.alias("_line")).where(F.col("_line") != "")
    return lines.select(F.from_csv("_line", _TEXT_SCHEMA, _CSV_OPTIONS).alias("f")).select(*_typed_fields())


def load_registration_uploads(uploads: DataFrame) -> DataFrame:
    """Parsed upload rows without the arrival time."""
    return parse_upload_lines(uploads).drop("received_at")


def _field(i: int) -> str:
    raw = f"fields[{i}]"
    return (
        f"CASE WHEN {raw} IS NULL OR {raw} = '' THEN NULL "
        f"WHEN starts_with({raw}, '\"') THEN nullif(replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"'), '') "
        f"ELSE {raw} END"
    )


PARSED_UPLOADS_CTE = f"""parsed_lines AS (
  SELECT upload_id, line_no, received_at,
         regexp_extract_all(regexp_replace(line, '\\r$', '') || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS fields
  FROM registration_uploads
  WHERE line_no <> 1 AND regexp_replace(line, '\\r$', '') <> ''),
parsed_uploads AS (
  SELECT upload_id, line_no,
         CASE WHEN regexp_full_match({_field(1)}, '[+-]?[0-9]+') THEN TRY_CAST({_field(1)} AS BIGINT) END AS record_id,
         {_field(2)} AS patient_id, {_field(3)} AS patient_name, {_field(4)} AS gender,
         CASE WHEN regexp_full_match({_field(5)}, '[+-]?[0-9]+') THEN TRY_CAST({_field(5)} AS INTEGER) END AS age,
         {_field(6)} AS department, {_field(7)} AS doctor,
         CASE WHEN regexp_full_match({_field(8)}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(round(TRY_CAST({_field(8)} AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END AS registration_fee,
         {_field(9)} AS is_first_visit, {_field(10)} AS registration_time, received_at
  FROM parsed_lines)"""

LOAD_REGISTRATION_UPLOADS_SQL = f"""WITH {PARSED_UPLOADS_CTE}
SELECT * EXCLUDE (received_at) FROM parsed_uploads
"""

