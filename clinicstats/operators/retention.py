"""Whether new patients stay: visits of each month's newcomers in the months after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.functions import duckdb_sql as D
from clinicstats.functions import pct_2dp
from clinicstats.operators.patients import timed_patient_rows


def patient_cohort_retention(clean: DataFrame) -> DataFrame:
    """Per month of first visit and months since: patients of that cohort, and how many came.

    Months are counted from year 0, so their differences are calendar months.
    A patient becomes one row with a set of months, however many visits there
    are; all later steps work on calendar-sized rows.
    """
    month = F.year("registration_time") * 12 + F.month("registration_time") - 1
    patients = timed_patient_rows(clean).select("patient_id", month.alias("month")).groupBy("patient_id").agg(
        F.min("month").alias("cohort"), F.collect_set("month").alias("months")
    )
    active = patients.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("patients")
    )
    latest = F.max("month").over(Window.partitionBy())
    cohorts = active.withColumn("latest", latest).groupBy("cohort", "latest").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "patients"))).alias("by_month")
    )
    grid = cohorts.select("cohort", "by_month", F.explode(F.sequence("cohort", "latest")).alias("month"))
    size, came = F.col("by_month")[F.col("cohort")], F.coalesce(F.col("by_month")[F.col("month")], F.lit(0).cast("bigint"))
    label = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return grid.select(
        label.alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        size.alias("cohort_patients"),
        came.alias("active_patients"),
        pct_2dp(came, size).alias("active_pct"),
    )


PATIENT_COHORT_RETENTION_SQL = f"""
WITH {D.CLEAN_CTES},
v AS (SELECT DISTINCT patient_id, date_trunc('month', registration_time) AS month FROM clean
      WHERE registration_time IS NOT NULL AND patient_id IS NOT NULL AND patient_id <> 'P0000000000'),
c AS (SELECT patient_id, min(month) AS cohort FROM v GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_patients FROM c GROUP BY 1),
g AS (SELECT cohort, cohort_patients,
             CAST(unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM v)) + 1)) AS INTEGER) AS months_since FROM s),
a AS (SELECT c.cohort, date_diff('month', c.cohort, v.month) AS months_since, count(*) AS n FROM v JOIN c USING (patient_id) GROUP BY ALL)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, g.months_since, g.cohort_patients,
       CAST(coalesce(a.n, 0) AS BIGINT) AS active_patients, {D.pct('coalesce(a.n, 0)', 'g.cohort_patients')} AS active_pct
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.months_since = g.months_since
"""
