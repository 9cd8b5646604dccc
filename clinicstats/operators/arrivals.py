"""Feed timeliness: how late registrations reach the store.

These jobs read the raw feed (every version), take the registration time
as written (offset ignored) and compare it with ``loaded_at`` on the wall
clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.functions import duckdb_sql as D
from clinicstats.functions import pct_2dp, registration_timestamp, time_valid
from clinicstats.functions.timetext import wall_hour, wall_micros
from clinicstats.operators.selection import nearest_rank_percentiles
from clinicstats.sources.tables import cut_lineage

_MICROS_PER_MINUTE = 60 * 1_000_000
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE

# A row is late when it lands more than this many hours after it happened.
LATE_HOURS = 24


def _lag_micros(ts: Column) -> Column:
    return wall_micros("loaded_at") - wall_micros(ts)


def late_arrivals(registrations: DataFrame, hours: int = LATE_HOURS) -> DataFrame:
    """Distinct (record_id, loaded_at) rows that landed more than ``hours`` after their time."""
    ts = registration_timestamp("registration_time")
    rows = registrations.select("record_id", "loaded_at", ts.alias("registration_time"), "department")
    rows = rows.where(F.col("registration_time").isNotNull())
    lag = _lag_micros(F.col("registration_time"))
    late = rows.where(lag > hours * _MICROS_PER_HOUR).withColumn("lag_hours", lag / F.lit(float(_MICROS_PER_HOUR)))
    return late.distinct()


def distinct_versions(registrations: DataFrame, *cols: str) -> DataFrame:
    """One row per stored version (record_id, loaded_at) with the columns asked for.

    Rows equal in (record_id, loaded_at) are exact copies, so de-duplicating
    on that pair plus the needed columns removes exactly the repeated rows
    while shuffling only those few columns.
    """
    return registrations.select("record_id", "loaded_at", *cols).distinct()


def arrival_lag_by_day(registrations: DataFrame) -> DataFrame:
    """Per registration date: rows, nearest-rank median and 95th percentile lag (minutes), late share.

    Exact copies count once.  The percentiles are exact and come from a
    two-pass selection (minute histograms, then ranking inside one minute
    per date and percentile), so a date holding a large share of all rows
    is never sorted in one task.  The de-duplicated lags are stored once
    in shared storage, since both passes read them.
    """
    ts = registration_timestamp("registration_time")
    rows = distinct_versions(registrations, "registration_time").select(
        F.to_date(ts).alias("date"), _lag_micros(ts).alias("_lag_us")
    )
    rows = cut_lineage(rows.where(F.col("date").isNotNull()), "lags")
    out = nearest_rank_percentiles(
        rows,
        ["date"],
        "_lag_us",
        {"p50": 0.5, "p95": 0.95},
        _MICROS_PER_MINUTE,
        {"late_rows": F.col("_v") > 1440 * _MICROS_PER_MINUTE},
    )
    return out.select(
        "date",
        F.col("n").alias("rows"),
        (F.col("p50") / F.lit(float(_MICROS_PER_MINUTE))).alias("median_lag"),
        (F.col("p95") / F.lit(float(_MICROS_PER_MINUTE))).alias("p95_lag"),
        "late_rows",
        pct_2dp(F.col("late_rows"), F.col("n")).alias("late_pct"),
    )


def load_monitor_by_hour(registrations: DataFrame) -> DataFrame:
    """Per loading hour: rows, exact repeats, corrections and rows with unusable times.

    The feed is collapsed once into its versions (record_id, loaded_at) with
    their copy count -- exact copies share both -- shuffling only the key and
    the validity flag; a record's earliest load comes from a window over its
    (few) versions.
    """
    versions = registrations.groupBy(
        "record_id", "loaded_at", (~time_valid("registration_time")).alias("_invalid")
    ).agg(F.count(F.lit(1)).alias("_copies"))
    first_load = F.min("loaded_at").over(Window.partitionBy("record_id"))
    marked = versions.select(
        wall_hour("loaded_at").alias("load_hour"),
        "_copies",
        "_invalid",
        (F.col("loaded_at") > first_load).alias("_correction"),
    )
    return marked.groupBy("load_hour").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
        F.count_if("_correction").alias("corrections"),
        F.sum(F.when(F.col("_invalid"), F.col("_copies")).otherwise(0)).cast("bigint").alias("invalid_time"),
    )


_TS = D.ts("registration_time")

LATE_ARRIVALS_SQL = f"""
SELECT DISTINCT record_id, loaded_at, {_TS} AS registration_time, department,
       date_diff('microsecond', {_TS}, loaded_at) / 3600000000.0 AS lag_hours
FROM registrations
WHERE {_TS} IS NOT NULL AND date_diff('microsecond', {_TS}, loaded_at) > 24 * 3600000000
"""

ARRIVAL_LAG_BY_DAY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM registrations),
l AS (SELECT CAST({_TS} AS DATE) AS date, date_diff('microsecond', {_TS}, loaded_at) AS lag FROM d
      WHERE {_TS} IS NOT NULL)
SELECT date, count(*) AS rows, quantile_disc(lag, 0.5) / 60000000.0 AS median_lag,
       quantile_disc(lag, 0.95) / 60000000.0 AS p95_lag, count_if(lag > 86400000000) AS late_rows,
       {D.pct('count_if(lag > 86400000000)', 'count(*)')} AS late_pct
FROM l GROUP BY date
"""

LOAD_MONITOR_BY_HOUR_SQL = f"""
WITH d AS (SELECT *, count(*) AS copies FROM registrations GROUP BY ALL),
m AS (SELECT date_trunc('hour', loaded_at) AS load_hour, copies,
             loaded_at > min(loaded_at) OVER (PARTITION BY record_id) AS correction,
             NOT {D.valid('registration_time')} AS invalid FROM d)
SELECT load_hour, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(copies) - count(*) AS BIGINT) AS repeats,
       count_if(correction) AS corrections, CAST(sum(CASE WHEN invalid THEN copies ELSE 0 END) AS BIGINT) AS invalid_time
FROM m GROUP BY load_hour
"""
