"""Gaps in registrations filled from other records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.functions import duckdb_sql as D
from clinicstats.operators.departments import identified
from clinicstats.sources.tables import cut_lineage


def _only(name: str) -> Column:
    """The one value that a group's rows hold, NULL if they hold several or none."""
    return F.when(F.min(name) == F.max(name), F.min(name)).alias(f"only_{name}")


def _with_date_between(rows: DataFrame) -> DataFrame:
    """Adds ``between``: the date of the nearest records before and after that have one, if both agree.

    ``rows`` are stored with ``part``, their range of record ids.  Records are ordered inside
    a range; one row for each range tells what lies before and after it.  Only records without
    a date are looked up, among themselves and the dates right beside them.
    """
    undated = F.col("date").isNull()
    others = [c for c in rows.columns if c not in ("part", "record_id", "date")]
    line = rows.select("part", "record_id", "date", F.when(undated, F.struct(*others)).alias("others"))
    dated = F.when(F.col("date").isNotNull(), F.col("record_id"))
    ranges = rows.groupBy("part").agg(F.min_by("date", dated).alias("first"), F.max_by("date", dated).alias("last"))
    order = Window.orderBy("part")
    before, after = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)
    around = ranges.select(
        "part",
        F.last("last", ignorenulls=True).over(order.rowsBetween(*before)).alias("part_before"),
        F.first("first", ignorenulls=True).over(order.rowsBetween(*after)).alias("part_after"),
    )
    inside = Window.partitionBy("part").orderBy("record_id")
    backwards = Window.partitionBy("part").orderBy(F.desc("record_id"))
    beside = undated | F.lag("date").over(inside).isNull() | F.lead("date").over(inside).isNull()
    near = line.withColumn("beside", beside).where("beside")
    near = near.withColumn("before", F.last("date", ignorenulls=True).over(inside.rowsBetween(*before)))
    near = near.withColumn("after", F.last("date", ignorenulls=True).over(backwards.rowsBetween(*before)))
    near = near.where(undated).join(around, "part")
    before, after = F.coalesce("before", "part_before"), F.coalesce("after", "part_after")
    found = near.select("record_id", "date", "others.*", F.when(before == after, before).alias("between"))
    return found.unionByName(rows.where(~undated).drop("part"), allowMissingColumns=True)


def repair_registrations(clean: DataFrame, doctors: DataFrame) -> DataFrame:
    """Clean registrations with gaps filled where other records leave no doubt.

    - gender and age: the only value that the patient's other registrations hold;
    - department: the only one in which ``doctors`` lists the doctor;
    - date: that of the records numbered just before and after, if both have the same.

    Values come from what was recorded, never from filled ones, and known values stay.
    ``filled`` names the columns filled in a row.
    """
    patient = F.when(identified(), F.col("patient_id")).alias("patient_id")
    rows = clean.select("record_id", patient, "gender", "age", "department", "doctor", F.to_date("registration_time").alias("date"))
    rows = cut_lineage(rows.repartitionByRange("record_id").withColumn("part", F.spark_partition_id()), "records-in-ranges")
    known = rows.where("patient_id IS NOT NULL").groupBy("patient_id").agg(_only("gender"), _only("age"))
    home = doctors.groupBy("doctor").agg(_only("department"))
    dated = _with_date_between(rows)
    # Only rows with a gap meet their patient's other values; the rest would crowd the join.
    gap = F.col("patient_id").isNotNull() & (F.col("gender").isNull() | F.col("age").isNull())
    dated = cut_lineage(dated, "dated-records")
    whole = dated.where(gap).join(known, "patient_id", "left").unionByName(dated.where(~gap), allowMissingColumns=True)
    whole = whole.join(home, "doctor", "left")
    fills = {"age": "only_age", "date": "between", "department": "only_department", "gender": "only_gender"}
    filled = F.array_compact(F.array(*[F.when(F.col(c).isNull() & F.col(fill).isNotNull(), F.lit(c)) for c, fill in fills.items()]))
    return whole.select("record_id", *[F.coalesce(c, fills[c]).alias(c) for c in ("gender", "age", "department", "date")], filled.alias("filled"))


REPAIR_REGISTRATIONS_SQL = f"""
WITH {D.CLEAN_CTES},
p AS (SELECT patient_id, any_value(gender) AS gender, count(DISTINCT gender) AS genders, any_value(age) AS age, count(DISTINCT age) AS ages
      FROM clean WHERE patient_id <> {D.PLACEHOLDER} GROUP BY patient_id),
h AS (SELECT doctor, any_value(department) AS department FROM doctors GROUP BY doctor HAVING count(DISTINCT department) = 1),
t AS (SELECT *, CAST(registration_time AS DATE) AS date,
             last_value(CAST(registration_time AS DATE) IGNORE NULLS) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
             first_value(CAST(registration_time AS DATE) IGNORE NULLS) OVER (ORDER BY record_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after
      FROM clean),
f AS (SELECT t.*, CASE WHEN genders = 1 THEN p.gender END AS g, CASE WHEN ages = 1 THEN p.age END AS a, h.department AS d,
             CASE WHEN before = after THEN before END AS b
      FROM t LEFT JOIN p ON p.patient_id = t.patient_id LEFT JOIN h ON h.doctor = t.doctor)
SELECT record_id, coalesce(gender, g) AS gender, coalesce(age, a) AS age, coalesce(department, d) AS department, coalesce(date, b) AS date,
       list_filter([CASE WHEN age IS NULL AND a IS NOT NULL THEN 'age' END, CASE WHEN date IS NULL AND b IS NOT NULL THEN 'date' END,
                    CASE WHEN department IS NULL AND d IS NOT NULL THEN 'department' END,
                    CASE WHEN gender IS NULL AND g IS NOT NULL THEN 'gender' END], lambda x: x IS NOT NULL) AS filled
FROM f
"""
