"""DuckDB text for the same column rules, used by reference SQL in tests.

Each helper returns a SQL expression over a column name, written so that
DuckDB computes exactly what the Spark expressions in this package compute.
"""

from __future__ import annotations

WS = "[ \\t\\n\\x0B\\f\\r\\x{3000}]"
PLACEHOLDER = "'P0000000000'"


def trim(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def nz(c: str) -> str:
    """Trimmed text, NULL when empty."""
    return f"nullif({trim(c)}, '')"


def shaped(c: str) -> str:
    return (
        f"regexp_full_match({trim(c)}, "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')"
    )


def ts(c: str) -> str:
    """Timestamp written in the text, or NULL when the text is not valid."""
    t = trim(c)
    return (
        f"CASE WHEN {shaped(c)} THEN try_strptime(substr({t}, 1, 10) || ' ' || substr({t}, 12, 8), "
        "'%Y-%m-%d %H:%M:%S') END"
    )


def valid(c: str) -> str:
    return f"({ts(c)} IS NOT NULL)"


def hour(c: str) -> str:
    return f"CAST(hour({ts(c)}) AS INTEGER)"


def month(c: str) -> str:
    return f"strftime({ts(c)}, '%Y-%m')"


def age_group(c: str, null_label: str | None = None) -> str:
    head = f"WHEN {c} IS NULL THEN '{null_label}' " if null_label else ""
    return (
        f"CASE {head}WHEN {c} <= 17 THEN '0-17岁' WHEN {c} <= 30 THEN '18-30岁' "
        f"WHEN {c} <= 45 THEN '31-45岁' WHEN {c} <= 60 THEN '46-60岁' ELSE '60岁以上' END"
    )


def cents(c: str) -> str:
    return f"CAST(round({c} * 100) AS HUGEINT)"


def mean_money(total: str, n: str, out: str = "DECIMAL(12,2)") -> str:
    """Mean of money rounded half up: total is a DECIMAL(.,2) sum, n a count."""
    num = cents(total)
    return f"CAST({hundredths(num, n)} AS {out})"


def pct(part: str, whole: str, out: str = "DECIMAL(5,2)") -> str:
    """100 * part / whole rounded half up, for integer part and whole."""
    return f"CAST({hundredths(f'CAST({part} AS HUGEINT) * 10000', f'CAST({whole} AS HUGEINT)')} AS {out})"


def money_pct(part: str, whole: str, out: str = "DECIMAL(5,2)") -> str:
    """100 * part / whole for money amounts, rounded half up."""
    return f"CAST({hundredths(f'{cents(part)} * 10000', cents(whole))} AS {out})"


def hundredths(num: str, den: str) -> str:
    q = f"sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den})))"
    return f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL OR ({num}) IS NULL THEN NULL ELSE CAST({q} AS DECIMAL(38,0)) * 0.01 END)"


CURRENT_CTE = (
    "current AS (SELECT * FROM registrations "
    "QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1)"
)


def clean_select(src: str = "current") -> str:
    """SELECT producing clean registrations from a current-registrations relation."""
    g = nz("gender")
    f = f"lower({nz('is_first_visit')})"
    return (
        "SELECT record_id, "
        f"upper({nz('patient_id')}) AS patient_id, "
        f"{nz('patient_name')} AS patient_name, "
        f"CASE WHEN {g} IN ('男', 'M', 'm') THEN '男' WHEN {g} IN ('女', 'F', 'f') THEN '女' END AS gender, "
        "CASE WHEN age BETWEEN 0 AND 120 THEN age END AS age, "
        f"{nz('department')} AS department, "
        f"{nz('doctor')} AS doctor, "
        "registration_fee, "
        f"CASE WHEN {f} IN ('true', '1') THEN true WHEN {f} IN ('false', '0') THEN false END AS is_first_visit, "
        f"{ts('registration_time')} AS registration_time, "
        f"loaded_at FROM {src}"
    )


CLEAN_CTES = f"{CURRENT_CTE}, clean AS ({clean_select()})"
