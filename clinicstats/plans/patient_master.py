"""One master record per patient over hospital desks and clinics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicstats.functions import duckdb_sql as D
from clinicstats.operators.cleaning import clean_registrations
from clinicstats.operators.departments import identified
from clinicstats.plans.current_tables import MERGE_UPLOADS_INTO_CURRENT_SQL, merge_uploads_into_current


def patient_master(registrations: DataFrame, uploads: DataFrame) -> DataFrame:
    """Latest known name, gender and birth year of every identified patient.

    Desk registrations and clinic uploads are merged to one row per record and cleaned.  Each
    value is the one loaded last among the rows that have it (of equal times, the greatest
    record_id), so a missing value never replaces a known one.  Two counts say how many of
    the patient's registrations come from desks and from clinics.
    """
    merged = clean_registrations(merge_uploads_into_current(registrations, uploads), keep=("source",))
    rows = merged.where(identified()).withColumn("birth_year", F.year("registration_time") - F.col("age"))

    def latest(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.struct("loaded_at", "record_id"))).alias(name)

    return rows.groupBy("patient_id").agg(
        latest("patient_name"),
        latest("gender"),
        latest("birth_year"),
        F.count_if(F.col("source") == "desk").alias("desk_registrations"),
        F.count_if(F.col("source") == "upload").alias("clinic_registrations"),
    )


def _latest_sql(name: str) -> str:
    return f"first({name} ORDER BY loaded_at DESC, record_id DESC) FILTER (WHERE {name} IS NOT NULL) AS {name}"


PATIENT_MASTER_SQL = f"""
WITH merged AS ({MERGE_UPLOADS_INTO_CURRENT_SQL}), clean AS ({D.clean_select('merged')}),
r AS (SELECT c.*, m.source, CAST(year(c.registration_time) - c.age AS INTEGER) AS birth_year FROM clean c JOIN merged m USING (record_id)
      WHERE c.patient_id <> {D.PLACEHOLDER})
SELECT patient_id, {_latest_sql('patient_name')}, {_latest_sql('gender')}, {_latest_sql('birth_year')},
       count_if(source = 'desk') AS desk_registrations, count_if(source = 'upload') AS clinic_registrations
FROM r GROUP BY patient_id
"""
