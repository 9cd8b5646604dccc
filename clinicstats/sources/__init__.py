"""Table sources and sinks."""

from clinicstats.sources.tables import (
    REGISTRATION_COLUMNS,
    REGISTRATION_SCHEMA,
    RECORD_COLUMNS,
    read_table,
    shared_dir,
)

__all__ = ["REGISTRATION_COLUMNS", "REGISTRATION_SCHEMA", "RECORD_COLUMNS", "read_table", "shared_dir"]
