"""Versions in the raw feed: exact repeats and the current version of a record.

The feed re-sends rows (exact copies) and sends corrected versions of a
record_id with a later ``loaded_at``.  Both jobs here shuffle on the record
key only; record_ids carry at most a few versions each, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.functions import duckdb_sql as D
from clinicstats.functions import registration_month
from clinicstats.functions.text import trimmed_or_null
from clinicstats.sources.tables import RECORD_COLUMNS, REGISTRATION_COLUMNS


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL equal to NULL); every differing version stays.

    A hash aggregation on the whole row: the map side already drops copies
    that land in the same task before anything is shuffled.
    """
    return df.distinct()


def current_registrations(df: DataFrame) -> DataFrame:
    """The latest-loaded version of each record_id, all columns unchanged.

    Rows equal in (record_id, loaded_at) are copies, so the pick is unique.
    Rows are dealt by record first: otherwise every task would sort all that
    it reads to drop a few old versions before the shuffle.
    """
    w = Window.partitionBy("record_id").orderBy(F.col("loaded_at").desc())
    return df.repartition("record_id").withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


DROP_EXACT_REPEATS_SQL = "SELECT DISTINCT * FROM registrations"

CURRENT_REGISTRATIONS_SQL = f"WITH {D.CURRENT_CTE} SELECT * FROM current"


def fee_corrections_audit(registrations: DataFrame) -> DataFrame:
    """Per registration month and department: corrected versions and the fee changes they made.

    Versions of a record are its distinct (record_id, loaded_at) rows; each
    version after the first is a correction.  A correction changes the fee
    when its fee differs from the previous version's (NULL counts as a
    value).  fee_delta sums new minus old fee where both are known.  Month
    and department are the correction's own (month of a valid time, else
    NULL; department trimmed).  Copies collapse before the shuffle and a
    record has only a few versions, so the per-record window is small.
    """
    versions = registrations.select(
        "record_id", "loaded_at", "registration_fee", "department", "registration_time"
    ).distinct()
    w = Window.partitionBy("record_id").orderBy("loaded_at")
    prev = F.lag(F.struct(F.col("registration_fee").alias("fee"))).over(w)
    marked = versions.select(
        registration_month("registration_time").alias("month"),
        trimmed_or_null("department").alias("department"),
        "registration_fee",
        prev.alias("_prev"),
    ).where(F.col("_prev").isNotNull())
    changed = ~F.col("registration_fee").eqNullSafe(F.col("_prev.fee"))
    delta = F.col("registration_fee") - F.col("_prev.fee")
    return marked.groupBy("month", "department").agg(
        F.count(F.lit(1)).alias("corrections"),
        F.count_if(changed).alias("fee_changes"),
        F.sum(F.when(changed, delta)).cast("decimal(22,2)").alias("fee_delta"),
    )


FEE_CORRECTIONS_AUDIT_SQL = f"""
WITH v AS (SELECT DISTINCT record_id, loaded_at, registration_fee, department, registration_time FROM registrations),
m AS (SELECT {D.month('registration_time')} AS month, {D.nz('department')} AS department, registration_fee,
             lag(registration_fee) OVER w AS prev_fee, row_number() OVER w AS pos
      FROM v WINDOW w AS (PARTITION BY record_id ORDER BY loaded_at))
SELECT month, department, count(*) AS corrections,
       count_if(registration_fee IS DISTINCT FROM prev_fee) AS fee_changes,
       CAST(sum(CASE WHEN registration_fee IS DISTINCT FROM prev_fee THEN registration_fee - prev_fee END)
            AS DECIMAL(22,2)) AS fee_delta
FROM m WHERE pos > 1 GROUP BY ALL
"""


def version_history(registrations: DataFrame) -> DataFrame:
    """Every version of each registration with its number and the period it was valid.

    ``valid_to`` is the load time of the next version, NULL for the latest.
    ``changed_columns`` names the record's columns that differ from the
    version before (NULL equals NULL), in alphabetical order.  A record has
    only a few versions, so the per-record windows are small.
    """
    w = Window.partitionBy("record_id").orderBy("loaded_at")
    versions = registrations.select(*REGISTRATION_COLUMNS).distinct().select(
        "*",
        F.row_number().over(w).alias("version_no"),
        F.lead("loaded_at").over(w).alias("valid_to"),
        F.lag(F.struct(*RECORD_COLUMNS)).over(w).alias("_before"),
    )
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in sorted(RECORD_COLUMNS)]
    none = F.array().cast("array<string>")
    names = F.when(F.col("_before").isNull(), none).otherwise(F.array_compact(F.array(*changed)))
    return versions.withColumn("changed_columns", names).drop("_before")


def state_at(versions: DataFrame, moment: object) -> DataFrame:
    """The current registrations as they stood at ``moment`` (a local date and time), from their version history."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("loaded_at") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(valid).select(*REGISTRATION_COLUMNS)


def month_end_restatement(registrations: DataFrame) -> DataFrame:
    """Per month and department: registrations and revenue as published at month end, and as known now.

    A version counts as published for its own month if it was the record's
    current one at the month's end, and as final if it is the latest.  Both
    follow from the period it was valid, so each version is looked at once,
    whatever the number of months.
    """
    versions = registrations.select(
        "record_id", "loaded_at", "registration_time", "department", "registration_fee"
    ).distinct()
    valid_to = F.lead("loaded_at").over(Window.partitionBy("record_id").orderBy("loaded_at"))
    rows = versions.select(
        registration_month("registration_time").alias("month"),
        trimmed_or_null("department").alias("department"),
        "registration_fee",
        "loaded_at",
        valid_to.alias("valid_to"),
    ).where(F.col("month").isNotNull())
    month_end = F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1).cast("timestamp_ntz")
    published = (F.col("loaded_at") < month_end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= month_end))
    final = F.col("valid_to").isNull()
    marked = rows.withColumns({"published": published, "final": final}).where("published OR final")

    def revenue(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(kind), F.col("registration_fee"))), F.lit(0)).cast("decimal(22,2)")

    grouped = marked.groupBy("month", "department").agg(
        F.count_if("published").alias("published_registrations"),
        F.count_if("final").alias("final_registrations"),
        revenue("published").alias("published_revenue"),
        revenue("final").alias("final_revenue"),
    )
    return grouped.withColumn(
        "revenue_change", (F.col("final_revenue") - F.col("published_revenue")).cast("decimal(22,2)")
    )


REGISTRATION_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM registrations),
l AS (SELECT *, row_number() OVER w AS version_no, lead(loaded_at) OVER w AS valid_to,
             {', '.join(f"lag({c}) OVER w AS old_{c}" for c in RECORD_COLUMNS)}
      FROM v WINDOW w AS (PARTITION BY record_id ORDER BY loaded_at))
SELECT {', '.join(REGISTRATION_COLUMNS)}, CAST(version_no AS INTEGER) AS version_no, valid_to,
       CASE WHEN version_no = 1 THEN []
            ELSE list_sort(list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in RECORD_COLUMNS)}],
                                       lambda x: x IS NOT NULL)) END AS changed_columns
FROM l
"""

MONTH_END_RESTATEMENT_SQL = f"""
WITH v AS (SELECT DISTINCT record_id, loaded_at, registration_fee, {D.month('registration_time')} AS month,
                  {D.nz('department')} AS department FROM registrations),
m AS (SELECT DISTINCT month, CAST(strptime(month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH AS TIMESTAMP) AS month_end
      FROM v WHERE month IS NOT NULL),
known AS (SELECT m.month AS closed, v.* FROM m JOIN v ON v.loaded_at < m.month_end
          QUALIFY row_number() OVER (PARTITION BY m.month, record_id ORDER BY loaded_at DESC) = 1),
f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1),
b AS (SELECT month, department, 1 AS p, 0 AS f, registration_fee AS pf, NULL AS ff FROM known WHERE closed = month
      UNION ALL
      SELECT month, department, 0, 1, NULL, registration_fee FROM f WHERE month IS NOT NULL)
SELECT month, department, CAST(sum(p) AS BIGINT) AS published_registrations, CAST(sum(f) AS BIGINT) AS final_registrations,
       CAST(coalesce(sum(pf), 0) AS DECIMAL(22,2)) AS published_revenue,
       CAST(coalesce(sum(ff), 0) AS DECIMAL(22,2)) AS final_revenue,
       CAST(coalesce(sum(ff), 0) - coalesce(sum(pf), 0) AS DECIMAL(22,2)) AS revenue_change
FROM b GROUP BY month, department
"""
