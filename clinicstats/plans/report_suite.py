"""The whole reporting job: profile, eight reports, seven saved CSV folders.

All eight reports and the profile come out of **one scan and one shuffle**:
a single GROUPING SETS aggregation over the derived columns (department,
doctor, hour, month, gender, age band, first-visit flag, and the grand
total).  Each task pre-aggregates its rows for every set, so the shuffle
carries about one row per group and task whatever the skew.  The tiny
grouped result is stored in shared storage and each report is cut
from it, with the same columns, values and order as the stand-alone
report functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicstats.functions import age_group, mean_2dp, pct_2dp, registration_hour, registration_month
from clinicstats.functions import duckdb_sql as D
from clinicstats.operators.reports import order_report
from clinicstats.sources.csv_io import count_report_rows, read_lines, write_report
from clinicstats.sources.tables import cut_lineage
from clinicstats.sources.uploads import load_upload_files, write_upload_files

DIMENSIONS = ("department", "doctor", "hour", "month", "gender", "age_group", "is_first_visit")
GROUPING_SETS = {
    "by_department": ("department",),
    "by_hour": ("hour",),
    "by_month": ("month",),
    "doctor_workload": ("department", "doctor"),
    "by_gender": ("gender",),
    "by_age_group": ("age_group",),
    "first_visit_ratio": ("is_first_visit",),
    "total": (),
}
# Saved folders and the report each holds (top_doctors holds every pair).
SAVED_REPORTS = {
    "by_department": "by_department",
    "by_hour": "by_hour",
    "by_month": "by_month",
    "top_doctors": "doctor_workload",
    "by_age_group": "by_age_group",
    "first_visit_ratio": "first_visit_ratio",
    "revenue_summary": "revenue_summary",
}
PROFILE_COLUMNS = ("age", "registration_fee")


def _mask(dims: tuple[str, ...]) -> int:
    """grouping_id() of a set: one bit per dimension, set when rolled up, first dimension highest."""
    bits = 0
    for d in DIMENSIONS:
        bits = (bits << 1) | (0 if d in dims else 1)
    return bits


def grouped_totals(df: DataFrame) -> DataFrame:
    """The one aggregation every report is cut from (lazy)."""
    src = df.select(
        *df.columns,
        registration_hour("registration_time").alias("hour"),
        registration_month("registration_time").alias("month"),
        age_group("age").alias("age_group"),
    )
    fee = F.col("registration_fee")
    aggs: list[Column] = [
        F.count(F.lit(1)).alias("n"),
        F.sum(fee).alias("fee_sum"),
        F.count(fee).alias("fee_count"),
        F.max(fee).alias("fee_max"),
        F.min(fee).alias("fee_min"),
        F.grouping_id().alias("gid"),
    ]
    for c in PROFILE_COLUMNS:
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"p_{c}_count"),
            F.avg(x).alias(f"p_{c}_mean"),
            F.stddev_samp(x).alias(f"p_{c}_stddev"),
            F.min(x).alias(f"p_{c}_min"),
            F.max(x).alias(f"p_{c}_max"),
        ]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).cast("bigint").alias(f"null_{c}") for c in df.columns]
    sets = [[F.col(d) for d in dims] for dims in GROUPING_SETS.values()]
    return src.groupingSets(sets, *[F.col(d) for d in DIMENSIONS]).agg(*aggs)


def _set(g: DataFrame, name: str) -> DataFrame:
    return g.where(F.col("gid") == _mask(GROUPING_SETS[name]))


def reports_from_totals(g: DataFrame, input_columns: list[str]) -> dict[str, DataFrame]:
    """Cut the profile and the eight reports from ``grouped_totals`` output."""
    total = _set(g, "total")
    out: dict[str, DataFrame] = {}
    out["row_count"] = total.select(F.col("n").alias("row_count"))
    out["numeric_profile"] = total.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"p_{c}_count").alias("count"),
                        F.col(f"p_{c}_mean").alias("mean"),
                        F.col(f"p_{c}_stddev").alias("stddev"),
                        F.col(f"p_{c}_min").alias("min"),
                        F.col(f"p_{c}_max").alias("max"),
                    )
                    for c in PROFILE_COLUMNS
                ]
            )
        )
    )
    out["null_counts"] = total.select(*[F.col(f"null_{c}").alias(c) for c in input_columns])
    revenue = F.col("fee_sum").cast("decimal(22,2)")
    out["by_department"] = order_report(
        _set(g, "by_department").select(
            "department",
            F.col("n").alias("registration_count"),
            mean_2dp(F.col("fee_sum"), F.col("fee_count")).alias("avg_fee"),
            revenue.alias("total_revenue"),
        ),
        ["department"],
        "registration_count",
    )
    out["by_hour"] = order_report(_set(g, "by_hour").select("hour", F.col("n").alias("count")), ["hour"])
    out["by_month"] = order_report(_set(g, "by_month").select("month", F.col("n").alias("count")), ["month"])
    out["doctor_workload"] = order_report(
        _set(g, "doctor_workload").select(
            "department", "doctor", F.col("n").alias("patient_count"), revenue.alias("total_revenue")
        ),
        ["department", "doctor"],
        "patient_count",
    )
    out["by_gender"] = order_report(_set(g, "by_gender").select("gender", F.col("n").alias("count")), ["gender"])
    out["by_age_group"] = order_report(
        _set(g, "by_age_group").select("age_group", F.col("n").alias("count")), ["age_group"]
    )
    flags = _set(g, "first_visit_ratio")
    out["first_visit_ratio"] = order_report(
        flags.select(
            "is_first_visit",
            F.col("n").alias("count"),
            pct_2dp(F.col("n"), F.sum("n").over(Window.partitionBy())).alias("ratio"),
        ),
        ["is_first_visit"],
    )
    out["revenue_summary"] = total.select(
        revenue.alias("total_revenue"),
        mean_2dp(F.col("fee_sum"), F.col("fee_count")).alias("avg_fee"),
        F.col("fee_max").cast("decimal(12,2)").alias("max_fee"),
        F.col("fee_min").cast("decimal(12,2)").alias("min_fee"),
    )
    return out


def run_reports(df: DataFrame, output_root: str | None = None) -> dict[str, DataFrame]:
    """Build the profile and all eight reports; with ``output_root``, save the seven report folders.

    The grouped totals are computed once and stored in the session's
    checkpoint folder, so the saves and the profile all read the same small
    result.
    """
    totals = grouped_totals(df)
    if output_root is not None:
        totals = cut_lineage(totals, "report-totals")
    out = reports_from_totals(totals, list(df.columns))
    if output_root is not None:
        for folder, report in SAVED_REPORTS.items():
            write_report(out[report], output_root, folder)
        out["saved"] = count_report_rows(df.sparkSession, output_root, list(SAVED_REPORTS))
    return out


def saved_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """(report, line_no, line) of the seven saved report folders, read back."""
    parts = [read_lines(spark, f"{root}/{name}").select(F.lit(name).alias("report"), "line_no", "line") for name in SAVED_REPORTS]
    return reduce(DataFrame.unionByName, parts)


def clinic_files_to_reports(uploads: DataFrame, root: str) -> DataFrame:
    """Store the clinics' uploads as CSV files, load them, and save the seven reports; returns the saved lines.

    Files are kept under ``root/files`` and reports under ``root/reports``.  A
    rerun replaces both, report by report, and leaves other folders alone.
    """
    write_upload_files(uploads, f"{root}/files")
    run_reports(load_upload_files(uploads.sparkSession, f"{root}/files"), f"{root}/reports")
    return saved_report_lines(uploads.sparkSession, f"{root}/reports")


SAVED_REPORT_ROWS_SQL = """
WITH d AS (SELECT department FROM registrations GROUP BY ALL),
h AS (SELECT 1 FROM registrations GROUP BY HOUR_EXPR),
m AS (SELECT 1 FROM registrations GROUP BY MONTH_EXPR),
w AS (SELECT 1 FROM registrations GROUP BY department, doctor),
a AS (SELECT 1 FROM registrations GROUP BY AGE_EXPR),
f AS (SELECT 1 FROM registrations GROUP BY is_first_visit)
SELECT 'by_department' AS report, (SELECT count(*) FROM d) AS rows
UNION ALL SELECT 'by_hour', (SELECT count(*) FROM h)
UNION ALL SELECT 'by_month', (SELECT count(*) FROM m)
UNION ALL SELECT 'top_doctors', (SELECT count(*) FROM w)
UNION ALL SELECT 'by_age_group', (SELECT count(*) FROM a)
UNION ALL SELECT 'first_visit_ratio', (SELECT count(*) FROM f)
UNION ALL SELECT 'revenue_summary', CAST(1 AS BIGINT)
""".replace("HOUR_EXPR", D.hour("registration_time")).replace("MONTH_EXPR", D.month("registration_time")).replace(
    "AGE_EXPR", D.age_group("age")
)
