"""Per-row derived columns: hour, month and age band."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clinicstats.functions import age_group, registration_hour, registration_month
from clinicstats.functions import duckdb_sql as D


def with_hour(df: DataFrame, time_col: str = "registration_time") -> DataFrame:
    """Add ``hour``: hour of day 0-23 of the time text, NULL when it is not valid."""
    return df.withColumn("hour", registration_hour(time_col))


def with_month(df: DataFrame, time_col: str = "registration_time") -> DataFrame:
    """Add ``month``: ``yyyy-MM`` of the time text, NULL when it is not valid."""
    return df.withColumn("month", registration_month(time_col))


def with_age_group(df: DataFrame, null_label: str | None = None) -> DataFrame:
    """Add ``age_group``: the age band label (NULL ages go to 60岁以上 by default)."""
    return df.withColumn("age_group", age_group("age", null_label))


def hour_of_registrations(registrations: DataFrame) -> DataFrame:
    """record_id, loaded_at and hour for every registrations row."""
    return with_hour(registrations).select("record_id", "loaded_at", "hour")


def month_of_registrations(registrations: DataFrame) -> DataFrame:
    """record_id, loaded_at and month for every registrations row."""
    return with_month(registrations).select("record_id", "loaded_at", "month")


def age_group_of_registrations(registrations: DataFrame) -> DataFrame:
    """record_id, loaded_at and age_group for every registrations row."""
    return with_age_group(registrations).select("record_id", "loaded_at", "age_group")


HOUR_OF_REGISTRATIONS_SQL = (
    f"SELECT record_id, loaded_at, {D.hour('registration_time')} AS hour FROM registrations"
)
MONTH_OF_REGISTRATIONS_SQL = (
    f"SELECT record_id, loaded_at, {D.month('registration_time')} AS month FROM registrations"
)
AGE_GROUP_OF_REGISTRATIONS_SQL = (
    f"SELECT record_id, loaded_at, {D.age_group('age')} AS age_group FROM registrations"
)
