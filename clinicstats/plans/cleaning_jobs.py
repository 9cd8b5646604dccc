"""Writing the de-duplicated, current, clean and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicstats.operators.cleaning import clean_registrations, quarantine_reasons
from clinicstats.operators.history import current_registrations, drop_exact_repeats
from clinicstats.plans.storage import write_parquet
from clinicstats.sources.tables import cut_lineage


def write_deduplicated(registrations: DataFrame, path: str) -> DataFrame:
    """Write the feed without exact repeats; returns the written table."""
    return write_parquet(drop_exact_repeats(registrations), path)


def write_current(registrations: DataFrame, path: str) -> DataFrame:
    """Write one current row per record_id; returns the written table."""
    return write_parquet(current_registrations(registrations), path)


def write_clean(registrations: DataFrame, path: str) -> DataFrame:
    """Write the clean current table; returns the written table."""
    return write_parquet(clean_registrations(current_registrations(registrations)), path)


def split_quarantine(
    registrations: DataFrame, departments: DataFrame, doctors: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid current rows unchanged and failing rows with their reasons.

    The rule check runs once: its result is stored in the session's
    checkpoint folder before the two tables are written from it.  Returns the quarantine table
    (record_id, loaded_at, reasons).
    """
    current = current_registrations(registrations)
    checked = cut_lineage(quarantine_reasons(current, departments, doctors), "quarantine")
    failing = F.size("reasons") > 0
    write_parquet(checked.where(~failing).select(*current.columns), valid_path)
    quarantined = write_parquet(checked.where(failing), quarantine_path)
    return quarantined.select("record_id", "loaded_at", "reasons")
