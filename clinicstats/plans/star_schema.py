"""Tables for reporting tools: registrations as facts, linked to dates, departments, doctors and patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicstats.functions import PLACEHOLDER_PATIENT
from clinicstats.functions import duckdb_sql as D
from clinicstats.plans.storage import write_parquet

# Linked table and its key, which the fact table holds under the same name.
LINKED_TABLES = {"dates": "date", "departments": "dept_code", "doctors": "doctor_id", "patients": "patient_id"}


def registration_facts(clean: DataFrame, departments: DataFrame, doctors: DataFrame) -> DataFrame:
    """One row per clean registration with the keys of its date, department, doctor and patient.

    A department or doctor that the catalog or roster doesn't have gives a NULL key.
    """
    codes = departments.groupBy("department").agg(F.min("dept_code").alias("dept_code"))
    roster = doctors.groupBy("doctor", "department").agg(F.min("doctor_id").alias("doctor_id"))
    linked = clean.join(codes, "department", "left").join(roster, ["doctor", "department"], "left")
    return linked.select(
        "record_id",
        F.to_date("registration_time").alias("date"),
        F.hour("registration_time").alias("hour"),
        "dept_code",
        "doctor_id",
        F.when(F.col("patient_id") != PLACEHOLDER_PATIENT, F.col("patient_id")).alias("patient_id"),
        "registration_fee",
        "is_first_visit",
    )


def calendar(facts: DataFrame) -> DataFrame:
    """The dates that registrations have, with the periods that reports group by."""
    return facts.where("date IS NOT NULL").select("date").distinct().select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.date_format("date", "yyyy-MM").alias("month"),
        (F.weekday("date") + 1).alias("weekday"),
        (F.weekday("date") >= 5).alias("is_weekend"),
    )


def patients(clean: DataFrame) -> DataFrame:
    """Identified patients with what their latest registration says of them."""
    known = clean.where(F.col("patient_id").isNotNull() & (F.col("patient_id") != PLACEHOLDER_PATIENT))
    latest = F.struct("loaded_at", "record_id")
    return known.groupBy("patient_id").agg(
        F.max_by("patient_name", F.when(F.col("patient_name").isNotNull(), latest)).alias("patient_name"),
        F.max_by("gender", F.when(F.col("gender").isNotNull(), latest)).alias("gender"),
        F.to_date(F.min("registration_time")).alias("first_visit_on"),
        F.count(F.lit(1)).alias("registrations"),
    )


def broken_keys(facts: DataFrame, linked: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key, times): fact keys that their linked table doesn't hold exactly once."""
    broken = None
    for name, key in LINKED_TABLES.items():
        used = facts.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("key")).distinct()
        held = linked[name].groupBy(F.col(key).cast("string").alias("key")).agg(F.count(F.lit(1)).alias("times"))
        wrong = used.join(held, "key", "left").select(
            F.lit(name).alias("table_name"), "key", F.coalesce("times", F.lit(0)).alias("times")
        ).where("times != 1")
        broken = wrong if broken is None else broken.unionByName(wrong)
    return broken


def write_star_schema(clean: DataFrame, departments: DataFrame, doctors: DataFrame, root: str) -> DataFrame:
    """Write the fact table and its four linked tables under ``root``; returns the fact table.

    Raises ValueError if a fact key doesn't occur exactly once in its linked
    table.  ``clean`` is read three times and should be stored.
    """
    spark = clean.sparkSession
    facts = write_parquet(registration_facts(clean, departments, doctors), f"{root}/registrations")
    tables = {
        "dates": calendar(facts),
        "departments": departments.dropDuplicates(["dept_code"]),
        "doctors": doctors.dropDuplicates(["doctor_id"]),
        "patients": patients(clean),
    }
    linked = {name: write_parquet(table, f"{root}/{name}") for name, table in tables.items()}
    wrong = broken_keys(facts, linked).head(5)
    if wrong:
        raise ValueError(f"keys not found exactly once in their linked tables: {wrong}")
    return spark.read.parquet(f"{root}/registrations")


REGISTRATION_FACTS_SQL = f"""WITH {D.CLEAN_CTES}
SELECT record_id, CAST(registration_time AS DATE) AS date, CAST(hour(registration_time) AS INTEGER) AS hour,
       (SELECT min(dept_code) FROM departments d WHERE d.department = clean.department) AS dept_code,
       (SELECT min(doctor_id) FROM doctors r WHERE r.department = clean.department AND r.doctor = clean.doctor) AS doctor_id,
       nullif(patient_id, 'P0000000000') AS patient_id, registration_fee, is_first_visit
FROM clean
"""
