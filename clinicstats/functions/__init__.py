"""Column expressions shared by the jobs."""

from clinicstats.functions.bands import AGE_BANDS, OVER_60_LABEL, UNKNOWN_AGE_LABEL, age_group
from clinicstats.functions.rounding import mean_2dp, pct_2dp, ratio_2dp
from clinicstats.functions.text import PLACEHOLDER_PATIENT, blank_to_null, trim_ws
from clinicstats.functions.timetext import (
    TIME_CLASSES,
    registration_date,
    registration_hour,
    registration_month,
    registration_timestamp,
    time_text_class,
    time_valid,
)

__all__ = [
    "AGE_BANDS",
    "OVER_60_LABEL",
    "UNKNOWN_AGE_LABEL",
    "PLACEHOLDER_PATIENT",
    "TIME_CLASSES",
    "age_group",
    "blank_to_null",
    "mean_2dp",
    "pct_2dp",
    "ratio_2dp",
    "registration_date",
    "registration_hour",
    "registration_month",
    "registration_timestamp",
    "time_text_class",
    "time_valid",
    "trim_ws",
]
