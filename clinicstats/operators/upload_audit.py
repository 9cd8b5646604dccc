"""Feed health of clinic uploads, one row per uploaded file.

Counts what the loading job tolerates silently -- blank lines, short and
long rows, cells that do not parse, lines uploaded again -- so that a clinic
whose exports go wrong is seen before its rows are trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicstats.functions import duckdb_sql as D
from clinicstats.functions import time_valid
from clinicstats.sources.tables import RECORD_COLUMNS
from clinicstats.sources.uploads import PARSED_UPLOADS_CTE, parse_upload_lines

# One CSV field followed by its comma: a quoted field (doubled quotes inside) or plain text.
FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*),'


def _field_count(line: Column) -> Column:
    return F.size(F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1))


def upload_quality_report(uploads: DataFrame) -> DataFrame:
    """Per upload: lines, data lines, blank lines, BOM, CR line ends, short and long rows,
    unparsable record ids, ages, fees and times, and lines already uploaded in an earlier file.
    """
    line = F.regexp_replace("line", "\r$", "")
    raw = uploads.select(
        "upload_id",
        "file_name",
        "received_at",
        "line_no",
        line.alias("_line"),
        F.col("line").endswith("\r").alias("_crlf"),
    )
    data = raw.where((F.col("line_no") != 1) & (F.col("_line") != ""))
    # The first file that brought each line; its own repeats don't count as uploaded again.
    first_file = data.groupBy("_line").agg(F.min(F.struct("received_at", "upload_id"))["upload_id"].alias("_first"))
    data = data.join(first_file, "_line").withColumn("_again", F.col("upload_id") != F.col("_first")).withColumn(
        "_fields", _field_count(F.col("_line"))
    )
    parsed = parse_upload_lines(uploads).select(
        "upload_id",
        "line_no",
        *[F.col(c).alias(f"_p_{c}") for c in ("record_id", "age", "registration_fee", "registration_time")],
    )
    text = F.from_csv("_line", ", ".join(f"{c} string" for c in RECORD_COLUMNS), {"escape": '"'})
    cells = data.join(parsed, ["upload_id", "line_no"]).withColumn("_t", text)

    def bad(name: str) -> Column:
        return F.col(f"_t.{name}").isNotNull() & F.col(f"_p_{name}").isNull()

    per_line = cells.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("_fields") < len(RECORD_COLUMNS)).alias("short_rows"),
        F.count_if(F.col("_fields") > len(RECORD_COLUMNS)).alias("long_rows"),
        F.count_if(bad("record_id")).alias("bad_record_id"),
        F.count_if(bad("age")).alias("bad_age"),
        F.count_if(bad("registration_fee")).alias("bad_fee"),
        F.count_if(F.col("_t.registration_time").isNotNull() & ~time_valid("_t.registration_time")).alias("bad_time"),
        F.count_if("_again").alias("reuploaded_lines"),
    )
    per_file = raw.groupBy("upload_id").agg(
        F.first("file_name").alias("file_name"),
        F.first("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("line_no") != 1) & (F.col("_line") == "")).alias("blank_lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("_line").startswith("﻿"))).alias("header_bom"),
        F.count_if("_crlf").alias("crlf_lines"),
    )
    zero = F.lit(0).cast("bigint")
    out = per_file.join(per_line, "upload_id", "left")
    return out.select(
        "upload_id",
        "file_name",
        "received_at",
        "lines",
        F.coalesce("data_lines", zero).alias("data_lines"),
        "blank_lines",
        F.coalesce("header_bom", F.lit(False)).alias("header_bom"),
        "crlf_lines",
        *[
            F.coalesce(c, zero).alias(c)
            for c in ("short_rows", "long_rows", "bad_record_id", "bad_age", "bad_fee", "bad_time", "reuploaded_lines")
        ],
    )


def _ddb_field(i: int) -> str:
    raw = f"fields[{i}]"
    return (
        f"CASE WHEN {raw} IS NULL OR {raw} = '' THEN NULL "
        f"WHEN starts_with({raw}, '\"') THEN nullif(replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"'), '') "
        f"ELSE {raw} END"
    )


def _upload_quality_sql() -> str:
    return f"""WITH {PARSED_UPLOADS_CTE},
raw AS (SELECT upload_id, file_name, received_at, line_no, regexp_replace(line, '\\r$', '') AS l,
               ends_with(line, chr(13)) AS crlf FROM registration_uploads),
data AS (SELECT upload_id, line_no, l, len(regexp_extract_all(l || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)) AS nf,
                regexp_extract_all(l || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS fields,
                upload_id <> first_value(upload_id) OVER (PARTITION BY l ORDER BY received_at, upload_id) AS again
         FROM raw WHERE line_no <> 1 AND l <> ''),
cells AS (SELECT d.*, p.record_id, p.age, p.registration_fee, {_ddb_field(1)} AS t_rid, {_ddb_field(5)} AS t_age,
                 {_ddb_field(8)} AS t_fee, {_ddb_field(10)} AS t_time
          FROM data d JOIN parsed_uploads p USING (upload_id, line_no)),
per_line AS (SELECT upload_id, count(*) AS data_lines, count_if(nf < 10) AS short_rows, count_if(nf > 10) AS long_rows,
                    count_if(t_rid IS NOT NULL AND record_id IS NULL) AS bad_record_id,
                    count_if(t_age IS NOT NULL AND age IS NULL) AS bad_age,
                    count_if(t_fee IS NOT NULL AND registration_fee IS NULL) AS bad_fee,
                    count_if(t_time IS NOT NULL AND NOT {D.valid('t_time')}) AS bad_time,
                    count_if(again) AS reuploaded_lines
             FROM cells GROUP BY upload_id),
per_file AS (SELECT upload_id, first(file_name) AS file_name, first(received_at) AS received_at, count(*) AS lines,
                    count_if(line_no <> 1 AND l = '') AS blank_lines,
                    bool_or(line_no = 1 AND starts_with(l, chr(65279))) AS header_bom, count_if(crlf) AS crlf_lines
             FROM raw GROUP BY upload_id)
SELECT f.upload_id, f.file_name, f.received_at, f.lines, coalesce(p.data_lines, 0) AS data_lines, f.blank_lines,
       coalesce(f.header_bom, false) AS header_bom, f.crlf_lines,
       coalesce(p.short_rows, 0) AS short_rows, coalesce(p.long_rows, 0) AS long_rows,
       coalesce(p.bad_record_id, 0) AS bad_record_id, coalesce(p.bad_age, 0) AS bad_age,
       coalesce(p.bad_fee, 0) AS bad_fee, coalesce(p.bad_time, 0) AS bad_time,
       coalesce(p.reuploaded_lines, 0) AS reuploaded_lines
FROM per_file f LEFT JOIN per_line p USING (upload_id)
"""


UPLOAD_QUALITY_REPORT_SQL = _upload_quality_sql()

