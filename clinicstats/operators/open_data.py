"""Counts for publication in which no group is small enough to single out a patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicstats.functions import age_group
from clinicstats.functions import duckdb_sql as D
from clinicstats.functions.bands import UNKNOWN_AGE_LABEL
from clinicstats.operators.departments import identified
from clinicstats.sources.tables import cut_lineage

GROUP = ["month", "department", "age_group", "gender"]


def open_data_counts(clean: DataFrame, least: int = 10) -> DataFrame:
    """Registrations and patients per month, department, age band and gender, ``least`` patients or more in each.

    Smaller groups lose their gender and are counted anew together; those that are still
    small lose their age band, then the department, then the month.  ``hidden`` says how many
    columns a group has lost.  What stays small after that is left out.  All rows
    without a real patient id count as one patient.

    Only the first step sees all patients of a group; later ones carry fewer than ``least``
    for each small group.
    """
    rows = clean.select(
        F.date_format("registration_time", "yyyy-MM").alias("month"),
        "department",
        age_group("age", UNKNOWN_AGE_LABEL).alias("age_group"),
        "gender",
        F.when(identified(), F.col("patient_id")).alias("patient"),
        F.lit(1).cast("bigint").alias("n"),
    )
    published = []
    for hidden, lost in enumerate([*reversed(GROUP), None]):
        rows = cut_lineage(rows.groupBy(*GROUP, "patient").agg(F.sum("n").alias("n")), "patients-of-groups")
        groups = rows.groupBy(*GROUP).agg(F.sum("n").alias("registrations"), F.count(F.lit(1)).alias("patients"))
        published.append(groups.where(F.col("patients") >= least).select(F.lit(hidden).alias("hidden"), *GROUP, "registrations", "patients"))
        if lost:
            small = groups.where(F.col("patients") < least).select(*[F.col(c).alias(f"small_{c}") for c in GROUP])
            same = [F.col(c).eqNullSafe(F.col(f"small_{c}")) for c in GROUP]
            rows = rows.join(small, same, "left_semi").withColumn(lost, F.lit(None).cast("string"))
    out = published[0]
    for part in published[1:]:
        out = out.unionByName(part)
    return out


def _step_sql(hidden: int, lost: str | None) -> str:
    before = "" if lost is None else f"l{hidden} AS (SELECT * EXCLUDE (c) REPLACE (CAST(NULL AS VARCHAR) AS {lost}) FROM s{hidden - 1} WHERE c < 10), "
    return f"{before}s{hidden} AS (SELECT *, count(DISTINCT patient) OVER (PARTITION BY {', '.join(GROUP)}) AS c FROM l{hidden})"


OPEN_DATA_COUNTS_SQL = f"""
WITH {D.CLEAN_CTES}, l0 AS (
  SELECT strftime(registration_time, '%Y-%m') AS month, department, {D.age_group('age', UNKNOWN_AGE_LABEL)} AS age_group, gender,
         coalesce(patient_id, {D.PLACEHOLDER}) AS patient
  FROM clean),
{', '.join(_step_sql(i, lost) for i, lost in enumerate([None, *reversed(GROUP)]))}
{' UNION ALL '.join(f"SELECT {i} AS hidden, {', '.join(GROUP)}, count(*) AS registrations, any_value(c) AS patients FROM s{i} WHERE c >= 10 GROUP BY {', '.join(GROUP)}" for i in range(5))}
"""
