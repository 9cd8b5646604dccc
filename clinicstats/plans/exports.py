"""Exporting a report as a spreadsheet-ready CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clinicstats.operators.reports import BY_DEPARTMENT_SQL
from clinicstats.sources.csv_io import read_lines, write_report


def export_report_csv(report: DataFrame, root: str, name: str) -> DataFrame:
    """Save ``report`` as ``<root>/<name>`` (one CSV file with a BOM) and return its lines.

    Returns (line_no, line) read back from the written file, line 1 being the
    BOM and the header; line ends (CR LF) are not part of the lines.
    """
    folder = write_report(report, root, name)
    return read_lines(report.sparkSession, folder)


def _csv_field(expr: str) -> str:
    return (
        f"CASE WHEN {expr} IS NULL THEN '' "
        f"WHEN regexp_matches({expr}, '[,\"\\r\\n]') THEN '\"' || replace({expr}, '\"', '\"\"') || '\"' "
        f"ELSE {expr} END"
    )


EXPORT_BY_DEPARTMENT_LINES_SQL = f"""
WITH r AS ({BY_DEPARTMENT_SQL})
SELECT 1 AS line_no, chr(65279) || 'department,registration_count,avg_fee,total_revenue' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY registration_count DESC, department NULLS FIRST) AS INTEGER),
       {_csv_field('department')} || ',' || CAST(registration_count AS VARCHAR) || ',' ||
       coalesce(CAST(avg_fee AS VARCHAR), '') || ',' || coalesce(CAST(total_revenue AS VARCHAR), '')
FROM r
"""
