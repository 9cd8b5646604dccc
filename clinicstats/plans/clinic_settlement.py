"""Monthly accounts of the satellite clinics, from the files they upload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicstats.functions import duckdb_sql as D
from clinicstats.operators.cleaning import clean_registrations
from clinicstats.plans.current_tables import latest_uploads
from clinicstats.sources.uploads import PARSED_UPLOADS_CTE, parse_upload_lines


def clinic_settlement(uploads: DataFrame) -> DataFrame:
    """Registrations, fees and missing fees per clinic and month, each registration once.

    A clinic is the folder that holds its files (NULL for files outside of any).  A record
    that was uploaded several times, be it by two clinics, counts where it was received last.
    """
    latest = latest_uploads(parse_upload_lines(uploads, keep=("file_name",)))
    rows = clean_registrations(latest.withColumnRenamed("received_at", "loaded_at"), keep=("file_name",))
    clinic = F.try_element_at(F.split("file_name", "/"), F.lit(-2))
    return rows.groupBy(clinic.alias("clinic"), F.date_format("registration_time", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("registrations"),
        F.coalesce(F.sum("registration_fee"), F.lit(0)).cast("decimal(22,2)").alias("total_fee"),
        F.count_if(F.col("registration_fee").isNull()).alias("missing_fees"),
    )


CLINIC_SETTLEMENT_SQL = f"""
WITH {PARSED_UPLOADS_CTE},
kept AS (SELECT * FROM parsed_uploads WHERE record_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, upload_id DESC, line_no DESC) = 1),
files AS (SELECT DISTINCT upload_id, line_no, file_name FROM registration_uploads)
SELECT CASE WHEN contains(file_name, '/') THEN split(file_name, '/')[-2] END AS clinic, {D.month('registration_time')} AS month,
       count(*) AS registrations, CAST(coalesce(sum(registration_fee), 0) AS DECIMAL(22,2)) AS total_fee,
       count_if(registration_fee IS NULL) AS missing_fees
FROM kept JOIN files USING (upload_id, line_no) GROUP BY 1, 2
"""
