"""Calendar and clock views of clean registrations.

Each job first aggregates to calendar-sized rows (dates, months, hours,
weekday slots); gap filling, running totals and ranks then work on those
small aggregates.  Gap filling generates the calendar from the aggregate's
own bounds and looks counts up in a folded map, so no cross join and no
fixed-size input is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.functions import duckdb_sql as D
from clinicstats.functions import mean_2dp, pct_2dp
from clinicstats.functions.timetext import wall_month

HOURS = 24


def _n() -> Column:
    return F.count(F.lit(1))


def timed(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("registration_time").isNotNull())


def _date() -> Column:
    return F.to_date("registration_time")


def _month() -> Column:
    return wall_month("registration_time")


def daily_department_volume(clean: DataFrame) -> DataFrame:
    """Rows, revenue and distinct patients (placeholder counting once) per date and department."""
    return timed(clean).groupBy(_date().alias("date"), "department").agg(
        _n().alias("registrations"),
        F.sum("registration_fee").cast("decimal(22,2)").alias("revenue"),
        F.count_distinct("patient_id").alias("distinct_patients"),
    )


def hour_department_matrix(clean: DataFrame) -> DataFrame:
    """24 rows per department present: rows per hour of day, 0 when none."""
    per_hour = timed(clean).groupBy("department", F.hour("registration_time").alias("hour")).agg(_n().alias("n"))
    folded = per_hour.groupBy("department").agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("m"))
    cells = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS - 1)),
        lambda h: F.struct(h.alias("hour"), F.coalesce(F.col("m")[h], F.lit(0).cast("bigint")).alias("registrations")),
    )
    return folded.select("department", F.inline(cells))


def weekday_hour_profile(clean: DataFrame) -> DataFrame:
    """Average rows per weekday (1 = Monday) and hour over the dates in the input's range; 168 rows."""
    spark = clean.sparkSession
    rows = timed(clean).select(
        (F.weekday("registration_time") + 1).alias("weekday"),
        F.hour("registration_time").alias("hour"),
        _date().alias("date"),
        F.lit(1).cast("bigint").alias("n"),
    )
    fill = spark.createDataFrame(
        [(w, h, None, 0) for w in range(1, 8) for h in range(HOURS)], "weekday int, hour int, date date, n bigint"
    )
    slots = rows.unionByName(fill).groupBy("weekday", "hour").agg(
        F.sum("n").alias("registrations"), F.min("date").alias("_lo"), F.max("date").alias("_hi")
    )
    everything = Window.partitionBy()
    lo, hi = F.min("_lo").over(everything), F.max("_hi").over(everything)
    span = F.datediff(hi, lo)
    offset = F.pmod(F.col("weekday") - 1 - F.weekday(lo), F.lit(7))
    days = F.when(lo.isNull(), F.lit(0)).otherwise(
        F.when(offset <= span, F.floor((span - offset) / 7) + 1).otherwise(F.lit(0))
    )
    out = slots.select("weekday", "hour", "registrations", days.cast("int").alias("days"))
    return out.select("*", mean_2dp(F.col("registrations"), F.col("days")).alias("avg_per_day")).orderBy(
        "weekday", "hour"
    )


def monthly_department_trend(clean: DataFrame) -> DataFrame:
    """Rows per month and department with the previous calendar month's rows and the change."""
    per_month = timed(clean).groupBy(_month().alias("month"), "department").agg(_n().alias("registrations"))
    w = Window.partitionBy("department").orderBy("month")
    prev = F.lag(F.struct("month", "registrations")).over(w)
    expected = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), -1), "yyyy-MM")
    with_prev = per_month.withColumn("_prev", prev).withColumn(
        "prev_registrations",
        F.when(F.col("_prev.month") == expected, F.col("_prev.registrations")).otherwise(F.lit(0).cast("bigint")),
    )
    return with_prev.select(
        "month",
        "department",
        "registrations",
        "prev_registrations",
        pct_2dp(F.col("registrations") - F.col("prev_registrations"), F.col("prev_registrations"), "decimal(12,2)").alias(
            "change_pct"
        ),
    )


def department_peak_hour(clean: DataFrame) -> DataFrame:
    """Busiest hour of day per department (smallest hour on ties) and its share."""
    per_hour = timed(clean).groupBy("department", F.hour("registration_time").alias("hour")).agg(_n().alias("n"))
    dept = Window.partitionBy("department")
    ranked = per_hour.select(
        "*",
        F.row_number().over(dept.orderBy(F.col("n").desc(), F.col("hour").asc())).alias("_pos"),
        F.sum("n").over(dept).alias("total"),
    )
    return ranked.where(F.col("_pos") == 1).select(
        "department",
        F.col("hour").cast("int").alias("peak_hour"),
        F.col("n").alias("peak_count"),
        "total",
        pct_2dp(F.col("n"), F.col("total")).alias("share_pct"),
    )


def busiest_days(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dates with the most rows (earlier date first on ties), with revenue."""
    per_day = timed(clean).groupBy(_date().alias("date")).agg(
        _n().alias("registrations"), F.sum("registration_fee").cast("decimal(22,2)").alias("revenue")
    )
    head = per_day.orderBy(F.col("registrations").desc(), F.col("date").asc()).limit(k)
    w = Window.orderBy(F.col("registrations").desc(), F.col("date").asc())
    return head.select(F.row_number().over(w).cast("int").alias("rank"), "date", "registrations", "revenue").orderBy(
        "rank"
    )


def _daily_counts_folded(clean: DataFrame) -> DataFrame:
    per_day = timed(clean).groupBy(_date().alias("date")).agg(_n().alias("n"))
    return per_day.agg(
        F.map_from_entries(F.collect_list(F.struct("date", "n"))).alias("m"),
        F.min("date").alias("lo"),
        F.max("date").alias("hi"),
    )


def rolling_7day_volume(clean: DataFrame, days: int = 7) -> DataFrame:
    """Rows per calendar date (every date filled) with the trailing ``days``-day total."""
    folded = _daily_counts_folded(clean)

    def count_on(d: Column) -> Column:
        return F.coalesce(F.col("m")[d], F.lit(0).cast("bigint"))

    cells = F.transform(
        F.coalesce(F.sequence("lo", "hi"), F.array().cast("array<date>")),
        lambda d: F.struct(
            d.alias("date"),
            count_on(d).alias("registrations"),
            F.aggregate(
                F.sequence(F.lit(0), F.lit(days - 1)),
                F.lit(0).cast("bigint"),
                lambda acc, i: acc + count_on(F.date_sub(d, i)),
            ).alias("rolling_7d"),
        ),
    )
    return folded.select(F.inline(cells)).orderBy("date")


def cumulative_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per month (0.00 when no fee) and its running total."""
    per_month = timed(clean).groupBy(_month().alias("month")).agg(
        F.coalesce(F.sum("registration_fee"), F.lit(0)).cast("decimal(22,2)").alias("revenue")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select(
        "month", "revenue", F.sum("revenue").over(running).cast("decimal(22,2)").alias("cumulative_revenue")
    ).orderBy("month")


def daily_volume_trend_fit(clean: DataFrame) -> DataFrame:
    """Least-squares line through each department's daily rows over the input's whole date range.

    Days without rows count as 0.  Only the per-(department, date) counts
    are needed: sums over x and x^2 of the full range have closed forms.
    """
    per_day = timed(clean).groupBy("department", _date().alias("date")).agg(_n().alias("y"))
    everything = Window.partitionBy()
    lo = F.min("date").over(everything)
    hi = F.max("date").over(everything)
    with_x = per_day.select(
        "department", F.col("y").cast("decimal(12,0)").alias("y"), F.datediff("date", lo).cast("decimal(8,0)").alias("x"),
        (F.datediff(hi, lo) + 1).alias("days"),
    )
    s = with_x.groupBy("department").agg(
        F.first("days").alias("days"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    # Whole numbers are subtracted exactly, so large counts that hardly vary keep their variance.
    n, number = F.col("days").cast("double"), F.col("days").cast("decimal(8,0)")
    sx = n * (n - 1) / 2
    var_x = n * n * (n * n - 1) / 12
    cov = (number * F.col("sxy")).cast("double") - sx * F.col("sy").cast("double")
    var_y = (number * F.col("syy") - F.col("sy") * F.col("sy")).cast("double")
    slope = F.when(var_x > 0, cov / var_x).otherwise(F.lit(0.0))
    return s.select(
        "department",
        F.col("days").cast("int").alias("days"),
        (F.col("sy").cast("double") / n).alias("mean_daily"),
        slope.alias("slope"),
        ((F.col("sy").cast("double") - slope * sx) / n).alias("intercept"),
        F.when(var_y > 0, slope * cov / var_y).alias("r2"),
    )


_CLEAN = f"WITH {D.CLEAN_CTES}"
_TIMED = "registration_time IS NOT NULL"

DAILY_DEPARTMENT_VOLUME_SQL = f"""{_CLEAN}
SELECT CAST(registration_time AS DATE) AS date, department, count(*) AS registrations,
       CAST(sum(registration_fee) AS DECIMAL(22,2)) AS revenue, count(DISTINCT patient_id) AS distinct_patients
FROM clean WHERE {_TIMED} GROUP BY ALL
"""

HOUR_DEPARTMENT_MATRIX_SQL = f"""{_CLEAN},
d AS (SELECT DISTINCT department FROM clean WHERE {_TIMED}),
c AS (SELECT department, hour(registration_time) AS hour, count(*) AS n FROM clean WHERE {_TIMED} GROUP BY ALL)
SELECT d.department, CAST(h.range AS INTEGER) AS hour, CAST(coalesce(c.n, 0) AS BIGINT) AS registrations
FROM d CROSS JOIN range(24) h
LEFT JOIN c ON c.department IS NOT DISTINCT FROM d.department AND c.hour = h.range
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""{_CLEAN},
t AS (SELECT registration_time FROM clean WHERE {_TIMED}),
b AS (SELECT min(CAST(registration_time AS DATE)) lo, max(CAST(registration_time AS DATE)) hi FROM t),
cal AS (SELECT isodow(d) AS weekday, count(*) AS days
        FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d FROM b WHERE lo IS NOT NULL) GROUP BY 1),
c AS (SELECT isodow(registration_time) AS weekday, hour(registration_time) AS hour, count(*) AS n FROM t GROUP BY ALL),
s AS (SELECT w.range AS weekday, h.range AS hour FROM range(1, 8) w CROSS JOIN range(24) h)
SELECT CAST(s.weekday AS INTEGER) AS weekday, CAST(s.hour AS INTEGER) AS hour,
       CAST(coalesce(c.n, 0) AS BIGINT) AS registrations, CAST(coalesce(cal.days, 0) AS INTEGER) AS days,
       {D.hundredths('CAST(coalesce(c.n, 0) AS HUGEINT) * 100', 'coalesce(cal.days, 0)')}::DECIMAL(12,2) AS avg_per_day
FROM s LEFT JOIN c ON c.weekday = s.weekday AND c.hour = s.hour LEFT JOIN cal ON cal.weekday = s.weekday
ORDER BY 1, 2
"""

MONTHLY_DEPARTMENT_TREND_SQL = f"""{_CLEAN},
m AS (SELECT strftime(registration_time, '%Y-%m') AS month, department, count(*) AS registrations
      FROM clean WHERE {_TIMED} GROUP BY ALL)
SELECT a.month, a.department, a.registrations, CAST(coalesce(p.registrations, 0) AS BIGINT) AS prev_registrations,
       {D.pct('a.registrations - coalesce(p.registrations, 0)', 'coalesce(p.registrations, 0)', 'DECIMAL(12,2)')}
         AS change_pct
FROM m a LEFT JOIN m p ON p.department IS NOT DISTINCT FROM a.department
  AND p.month = strftime(strptime(a.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
"""

DEPARTMENT_PEAK_HOUR_SQL = f"""{_CLEAN},
c AS (SELECT department, hour(registration_time) AS hour, count(*) AS n FROM clean WHERE {_TIMED} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY department ORDER BY n DESC, hour) AS pos,
             sum(n) OVER (PARTITION BY department) AS total FROM c)
SELECT department, CAST(hour AS INTEGER) AS peak_hour, n AS peak_count, CAST(total AS BIGINT) AS total,
       {D.pct('n', 'total')} AS share_pct
FROM r WHERE pos = 1
"""

BUSIEST_DAYS_SQL = f"""{_CLEAN},
c AS (SELECT CAST(registration_time AS DATE) AS date, count(*) AS registrations,
             CAST(sum(registration_fee) AS DECIMAL(22,2)) AS revenue FROM clean WHERE {_TIMED} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY registrations DESC, date) AS INTEGER) AS rank, date, registrations, revenue
FROM c ORDER BY rank LIMIT 10
"""

ROLLING_7DAY_VOLUME_SQL = f"""{_CLEAN},
c AS (SELECT CAST(registration_time AS DATE) AS date, count(*) AS n FROM clean WHERE {_TIMED} GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM c
      HAVING min(date) IS NOT NULL),
f AS (SELECT d.date, CAST(coalesce(c.n, 0) AS BIGINT) AS registrations FROM d LEFT JOIN c USING (date))
SELECT date, registrations,
       CAST(sum(registrations) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM f ORDER BY date
"""

CUMULATIVE_MONTHLY_REVENUE_SQL = f"""{_CLEAN},
m AS (SELECT strftime(registration_time, '%Y-%m') AS month, coalesce(sum(registration_fee), 0) AS revenue
      FROM clean WHERE {_TIMED} GROUP BY 1)
SELECT month, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2))
         AS cumulative_revenue
FROM m ORDER BY month
"""

DAILY_VOLUME_TREND_FIT_SQL = f"""{_CLEAN},
t AS (SELECT department, CAST(registration_time AS DATE) AS date FROM clean WHERE {_TIMED}),
b AS (SELECT min(date) lo, max(date) hi FROM t),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
d AS (SELECT DISTINCT department FROM t),
c AS (SELECT department, date, count(*) AS y FROM t GROUP BY ALL),
g AS (SELECT d.department, CAST(cal.date - b.lo AS DOUBLE) AS x, CAST(coalesce(c.y, 0) AS DOUBLE) AS y
      FROM d CROSS JOIN cal CROSS JOIN b
      LEFT JOIN c ON c.department IS NOT DISTINCT FROM d.department AND c.date = cal.date)
SELECT department, CAST(count(*) AS INTEGER) AS days, avg(y) AS mean_daily,
       coalesce(regr_slope(y, x), 0.0) AS slope, avg(y) - coalesce(regr_slope(y, x), 0.0) * avg(x) AS intercept,
       CASE WHEN var_pop(y) > 1e-9 THEN regr_r2(y, x) END AS r2
FROM g GROUP BY department
"""


def department_weekday_mix(clean: DataFrame) -> DataFrame:
    """Each department's share of its registrations per weekday (1 = Monday) against the hospital's.

    Seven rows per department present, zeros included.  share_pct is the
    department's rows on that weekday over its rows; hospital_pct the same
    for all rows; difference_pct their difference, so a positive value marks
    a weekday the department is busier on than the hospital as a whole.
    """
    per = timed(clean).groupBy("department", (F.weekday("registration_time") + 1).alias("weekday")).agg(
        _n().alias("n")
    )
    folded = per.groupBy("department").agg(
        F.map_from_entries(F.collect_list(F.struct("weekday", "n"))).alias("m"), F.sum("n").alias("total")
    )
    cells = F.transform(
        F.sequence(F.lit(1), F.lit(7)),
        lambda d: F.struct(d.alias("weekday"), F.coalesce(F.col("m")[d], F.lit(0).cast("bigint")).alias("registrations")),
    )
    rows = folded.select("department", "total", F.inline(cells))
    hospital = Window.partitionBy("weekday")
    everything = Window.partitionBy()
    share = pct_2dp(F.col("registrations"), F.col("total"))
    hospital_share = pct_2dp(F.sum("registrations").over(hospital), F.sum("registrations").over(everything))
    out = rows.select(
        "department",
        F.col("weekday").cast("int").alias("weekday"),
        "registrations",
        share.alias("share_pct"),
        hospital_share.alias("hospital_pct"),
    )
    return out.withColumn("difference_pct", (F.col("share_pct") - F.col("hospital_pct")).cast("decimal(6,2)"))


DEPARTMENT_WEEKDAY_MIX_SQL = f"""{_CLEAN},
c AS (SELECT department, isodow(registration_time) AS weekday, count(*) AS n FROM clean WHERE {_TIMED} GROUP BY ALL),
d AS (SELECT department, sum(n) AS total FROM c GROUP BY department),
g AS (SELECT d.department, d.total, CAST(w.range AS INTEGER) AS weekday, CAST(coalesce(c.n, 0) AS BIGINT) AS registrations
      FROM d CROSS JOIN range(1, 8) w
      LEFT JOIN c ON c.department IS NOT DISTINCT FROM d.department AND c.weekday = w.range),
h AS (SELECT *, sum(registrations) OVER (PARTITION BY weekday) AS day_total, sum(registrations) OVER () AS all_total FROM g)
SELECT department, weekday, registrations, {D.pct('registrations', 'total')} AS share_pct,
       {D.pct('day_total', 'all_total')} AS hospital_pct,
       CAST({D.pct('registrations', 'total')} - {D.pct('day_total', 'all_total')} AS DECIMAL(6,2)) AS difference_pct
FROM h
"""
