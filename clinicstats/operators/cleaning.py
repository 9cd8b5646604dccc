"""Standardizing, validating and auditing registrations.

Row rules are column expressions; the department catalog and the doctor
roster are joined on trimmed names.  Both dimension tables are small and
fixed, so Spark broadcasts them when its size estimate allows and falls back
to a shuffle join otherwise -- nothing here forces a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.functions import duckdb_sql as D
from clinicstats.functions import registration_timestamp, time_text_class, time_valid, trim_ws
from clinicstats.functions.text import trimmed_or_null
from clinicstats.functions.timetext import TIME_CLASSES
from clinicstats.sources.tables import REGISTRATION_COLUMNS

# Rule names of the quality check, in report order.  The first eight are
# row rules; the last two count repeated rows and superseded versions.
ROW_RULES = (
    "time_invalid",
    "age_invalid",
    "fee_missing",
    "department_unknown",
    "fee_out_of_range",
    "doctor_not_in_department",
    "gender_invalid",
    "flag_invalid",
)
QUALITY_RULES = ROW_RULES + ("duplicate_row", "superseded_version")

# Recorded gender codes (after trimming) and the value they stand for; any
# other text becomes NULL.
GENDER_CODES = {"男": "男", "M": "男", "m": "男", "女": "女", "F": "女", "f": "女"}
# First-visit flag texts (trimmed, lower-cased) and their meaning; any other text becomes NULL.
FLAG_CODES = {"true": True, "1": True, "false": False, "0": False}

# Lowest and highest plausible age in years.
AGE_MIN, AGE_MAX = 0, 120


def clean_registrations(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, trimmed values that analyses can group on safely.

    Text is trimmed (U+3000 included) and empty text becomes NULL.
    patient_id is upper-cased; gender maps M/m to 男 and F/f to 女, anything
    else but 男/女 to NULL; ages outside 0-120 become NULL; the first-visit
    flag becomes a boolean (true/1, false/0, case ignored); the time text
    becomes the timestamp it names, or NULL.  Cleaning twice changes nothing.
    Further columns named in ``keep`` stay as they are.
    """
    gender = F.create_map(*[F.lit(x) for pair in GENDER_CODES.items() for x in pair])[trim_ws("gender")]
    flag = F.create_map(*[F.lit(x) for pair in FLAG_CODES.items() for x in pair])[F.lower(trim_ws("is_first_visit"))]
    return current.select(
        "record_id",
        F.upper(trimmed_or_null("patient_id")).alias("patient_id"),
        trimmed_or_null("patient_name").alias("patient_name"),
        gender.alias("gender"),
        F.when(F.col("age").between(AGE_MIN, AGE_MAX), F.col("age")).alias("age"),
        trimmed_or_null("department").alias("department"),
        trimmed_or_null("doctor").alias("doctor"),
        "registration_fee",
        flag.alias("is_first_visit"),
        _clean_time(F.col("registration_time")).alias("registration_time"),
        "loaded_at",
        *keep,
    )


def _clean_time(c: Column) -> Column:
    # A clean table's timestamp casts back to the plain text it came from.
    return registration_timestamp(c.cast("string"))


def with_rule_flags(df: DataFrame, departments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Add one boolean column per row rule (named as in ROW_RULES)."""
    catalog = departments.select(
        F.col("department").alias("_cat_department"),
        F.col("fee_min").alias("_fee_min"),
        F.col("fee_max").alias("_fee_max"),
        F.lit(True).alias("_known"),
    )
    roster = doctors.select(
        F.col("department").alias("_ros_department"), F.col("doctor").alias("_ros_doctor"), F.lit(True).alias("_rostered")
    ).distinct()
    dept = trim_ws("department")
    doc = trim_ws("doctor")
    base = df.withColumn("_dept", dept).withColumn("_doc", doc)
    joined = base.join(catalog, base["_dept"] == catalog["_cat_department"], "left").join(
        roster, (F.col("_dept") == roster["_ros_department"]) & (F.col("_doc") == roster["_ros_doctor"]), "left"
    )
    known = F.coalesce(F.col("_known"), F.lit(False))
    fee = F.col("registration_fee")
    gender = trim_ws("gender")
    flags = {
        "time_invalid": ~time_valid("registration_time"),
        "age_invalid": F.col("age").isNull() | ~F.col("age").between(AGE_MIN, AGE_MAX),
        "fee_missing": fee.isNull(),
        "department_unknown": ~known,
        "fee_out_of_range": known & fee.isNotNull() & ((fee < F.col("_fee_min")) | (fee > F.col("_fee_max"))),
        "doctor_not_in_department": known & F.col("_rostered").isNull(),
        "gender_invalid": F.coalesce(~gender.isin("男", "女"), F.lit(True)),
        "flag_invalid": F.coalesce(~F.col("is_first_visit").isin("True", "False"), F.lit(True)),
    }
    return joined.select(*df.columns, *[F.coalesce(v, F.lit(False)).alias(k) for k, v in flags.items()])


def registration_quality_check(df: DataFrame, departments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Rows breaking each of the ten quality rules, all ten always present.

    Row rules are evaluated on every row, and a row's outcomes are packed into
    the bits of one number, so the shuffle carries three numbers a row.  A
    version is a (record_id, loaded_at); exact copies share both and so also
    every rule outcome.  Versions are counted where they begin in the order of
    a record's rows, which needs no table of all keys in memory.  Repeats are
    rows minus versions; superseded versions are versions minus records.
    """
    flagged = with_rule_flags(df, departments, doctors)
    broken = sum(F.col(r).cast("int") * (1 << i) for i, r in enumerate(ROW_RULES))
    of_record = Window.partitionBy("record_id").orderBy("loaded_at", "_broken")
    version = F.struct("loaded_at", "_broken")
    rows = flagged.select("record_id", "loaded_at", broken.alias("_broken"))
    rows = rows.select("*", F.lag(version).over(of_record).alias("_before"))
    totals = rows.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(~F.col("_before").eqNullSafe(version)).alias("_versions"),
        F.count_if(F.col("_before").isNull() & F.col("record_id").isNotNull()).alias("_records"),
        *[F.count_if(F.col("_broken").bitwiseAND(1 << i) != 0).alias(r) for i, r in enumerate(ROW_RULES)],
    )
    cells = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in ROW_RULES]
    cells.append(
        F.struct(
            F.lit("duplicate_row").alias("rule"),
            (F.coalesce(F.col("_rows"), F.lit(0)) - F.col("_versions")).cast("bigint").alias("violations"),
        )
    )
    cells.append(
        F.struct(
            F.lit("superseded_version").alias("rule"),
            (F.col("_versions") - F.col("_records")).cast("bigint").alias("violations"),
        )
    )
    out = totals.select(F.inline(F.array(*cells)))
    return out.select("rule", F.coalesce("violations", F.lit(0).cast("bigint")).alias("violations"))


def quarantine_reasons(current: DataFrame, departments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Current rows with ``reasons``: the row rules each breaks, sorted (empty when valid)."""
    flagged = with_rule_flags(current, departments, doctors)
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in ROW_RULES])))
    return flagged.select(*current.columns, reasons.alias("reasons"))


def time_text_audit(df: DataFrame) -> DataFrame:
    """Rows per time-text class, all six classes present (zeros included)."""
    spark = df.sparkSession
    rows = df.select(time_text_class("registration_time").alias("class"), F.lit(1).cast("bigint").alias("n"))
    fill = spark.createDataFrame([(c, 0) for c in TIME_CLASSES], "class string, n bigint")
    return rows.unionByName(fill).groupBy("class").agg(F.sum("n").alias("count")).orderBy("class")


CLEAN_REGISTRATIONS_SQL = f"WITH {D.CLEAN_CTES} SELECT * FROM clean"


def _rule_sql(src: str) -> str:
    t = D.trim
    return f"""
    SELECT r.*,
      NOT {D.valid('r.registration_time')} AS time_invalid,
      (r.age IS NULL OR r.age NOT BETWEEN 0 AND 120) AS age_invalid,
      r.registration_fee IS NULL AS fee_missing,
      c.department IS NULL AS department_unknown,
      coalesce(c.department IS NOT NULL AND r.registration_fee IS NOT NULL
               AND (r.registration_fee < c.fee_min OR r.registration_fee > c.fee_max), false) AS fee_out_of_range,
      (c.department IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctors d WHERE d.department = {t('r.department')}
                                                 AND d.doctor = {t('r.doctor')})) AS doctor_not_in_department,
      coalesce({t('r.gender')} NOT IN ('男', '女'), true) AS gender_invalid,
      coalesce(r.is_first_visit NOT IN ('True', 'False'), true) AS flag_invalid
    FROM {src} r LEFT JOIN departments c ON c.department = {t('r.department')}
    """


REGISTRATION_QUALITY_CHECK_SQL = f"""
WITH f AS ({_rule_sql('registrations')}),
s AS (SELECT count(*) AS n,
             {', '.join(f'count_if({r}) AS {r}' for r in ROW_RULES)},
             (SELECT count(*) FROM (SELECT DISTINCT * FROM registrations)) AS distinct_rows,
             (SELECT count(*) FROM (SELECT DISTINCT record_id, loaded_at FROM registrations)) AS versions,
             (SELECT count(DISTINCT record_id) FROM registrations) AS records
      FROM f)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  {' UNION ALL '.join(f"SELECT '{r}' AS rule, {r} AS violations FROM s" for r in ROW_RULES)}
  UNION ALL SELECT 'duplicate_row', n - distinct_rows FROM s
  UNION ALL SELECT 'superseded_version', versions - records FROM s)
"""

QUARANTINE_INVALID_REGISTRATIONS_SQL = f"""
WITH {D.CURRENT_CTE}, f AS ({_rule_sql('current')})
SELECT record_id, loaded_at,
       list_sort(list_filter([{', '.join(f"CASE WHEN {r} THEN '{r}' END" for r in ROW_RULES)}], lambda x: x IS NOT NULL))
         AS reasons
FROM f WHERE {' OR '.join(ROW_RULES)}
"""

_DT = D.trim("registration_time")
TIME_TEXT_AUDIT_SQL = f"""
WITH c AS (
  SELECT CASE WHEN registration_time IS NULL THEN 'null'
              WHEN {_DT} = '' THEN 'empty'
              WHEN {D.valid('registration_time')} AND length({_DT}) = 19 THEN 'valid_plain'
              WHEN {D.valid('registration_time')} THEN 'valid_with_offset'
              WHEN {D.shaped('registration_time')} THEN 'impossible_date'
              ELSE 'other_format' END AS class
  FROM registrations)
SELECT k.class, CAST(count(c.class) AS BIGINT) AS count
FROM (VALUES {', '.join(f"('{c}')" for c in TIME_CLASSES)}) k(class) LEFT JOIN c ON c.class = k.class
GROUP BY k.class ORDER BY k.class
"""

REGISTRATION_COLUMN_LIST = ", ".join(REGISTRATION_COLUMNS)
