"""Department and doctor analytics over clean current registrations.

Every job aggregates first (partial aggregation in each task, so a
department holding a third of all rows costs no more shuffle than a small
one) and only then ranks or shares over the aggregated rows, whose number is
bounded by the number of departments and doctors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.functions import PLACEHOLDER_PATIENT, UNKNOWN_AGE_LABEL, age_group, mean_2dp, pct_2dp, ratio_2dp
from clinicstats.functions import duckdb_sql as D
from clinicstats.functions.bands import BAND_LABELS
from clinicstats.functions.timetext import wall_month


def identified(patient_id: Column | str = "patient_id") -> Column:
    """True for a real patient id (not NULL, not the placeholder)."""
    c = F.col(patient_id) if isinstance(patient_id, str) else patient_id
    return c.isNotNull() & (c != PLACEHOLDER_PATIENT)


def _n() -> Column:
    return F.count(F.lit(1))


def doctor_rank_in_department(clean: DataFrame) -> DataFrame:
    """Registrations, rank (ties share) and share per doctor within the department."""
    pairs = clean.groupBy("department", "doctor").agg(_n().alias("registrations"))
    dept = Window.partitionBy("department")
    return pairs.select(
        "department",
        "doctor",
        "registrations",
        F.rank().over(dept.orderBy(F.col("registrations").desc())).cast("int").alias("dept_rank"),
        pct_2dp(F.col("registrations"), F.sum("registrations").over(dept)).alias("share_pct"),
    )


def top_doctors_per_department(clean: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest doctors of each department (ties broken by doctor name)."""
    pairs = clean.groupBy("department", "doctor").agg(_n().alias("registrations"))
    w = Window.partitionBy("department").orderBy(F.col("registrations").desc(), F.col("doctor").asc_nulls_first())
    ranked = pairs.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k).select("department", "position", "doctor", "registrations")


def doctor_monthly_workload(clean: DataFrame) -> DataFrame:
    """Rows, revenue and distinct patients per month, department and doctor."""
    timed = clean.where(F.col("registration_time").isNotNull())
    return timed.groupBy(
        wall_month("registration_time").alias("month"), "department", "doctor"
    ).agg(
        _n().alias("registrations"),
        F.sum("registration_fee").cast("decimal(22,2)").alias("revenue"),
        F.count_distinct("patient_id").alias("patients"),
    )


def department_doctor_rollup(clean: DataFrame) -> DataFrame:
    """Doctor rows, department subtotals and the grand total in one ROLLUP."""
    agg = clean.rollup("department", "doctor").agg(
        _n().alias("registrations"),
        F.sum("registration_fee").cast("decimal(22,2)").alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "doctor").when(F.col("_gid") == 1, "department").otherwise("total")
    return agg.select(level.alias("level"), "department", "doctor", "registrations", "revenue")


def department_gender_visit_cube(clean: DataFrame) -> DataFrame:
    """Rows over all eight subsets of (department, gender, is_first_visit)."""
    agg = clean.cube("department", "gender", "is_first_visit").agg(
        _n().alias("registrations"),
        F.grouping("department").alias("_d"),
        F.grouping("gender").alias("_g"),
        F.grouping("is_first_visit").alias("_f"),
    )

    def yn(c: str) -> Column:
        return F.when(F.col(c) == 1, "Y").otherwise("N")

    return agg.select(
        F.concat(yn("_d"), yn("_g"), yn("_f")).alias("rolled"), "department", "gender", "is_first_visit", "registrations"
    )


def age_gender_crosstab(clean: DataFrame) -> DataFrame:
    """Rows per age band (unknown ages in their own band) across gender columns; six rows."""
    spark = clean.sparkSession
    band = age_group("age", UNKNOWN_AGE_LABEL).alias("age_group")
    rows = clean.select(
        band,
        (F.col("gender") == "男").cast("int").alias("m"),
        (F.col("gender") == "女").cast("int").alias("f"),
        F.col("gender").isNull().cast("int").alias("u"),
        F.lit(1).alias("t"),
    )
    labels = BAND_LABELS + (UNKNOWN_AGE_LABEL,)
    fill = spark.createDataFrame([(b, 0, 0, 0, 0) for b in labels], "age_group string, m int, f int, u int, t int")
    return (
        rows.unionByName(fill)
        .groupBy("age_group")
        .agg(
            F.sum(F.coalesce("m", F.lit(0))).cast("bigint").alias("male"),
            F.sum(F.coalesce("f", F.lit(0))).cast("bigint").alias("female"),
            F.sum("u").cast("bigint").alias("unknown"),
            F.sum("t").cast("bigint").alias("total"),
        )
        .orderBy("age_group")
    )


def department_age_profile(clean: DataFrame) -> DataFrame:
    """Mean and median age and shares of children (<18) and seniors (>60) per department.

    The median is an exact percentile whose buffer keeps one counter per
    distinct age (at most 121), so a huge department costs no memory.
    """
    age = F.col("age")
    agg = clean.groupBy("department").agg(
        F.count("age").alias("aged"),
        F.avg(age.cast("double")).alias("mean_age"),
        F.percentile(age, 0.5).alias("median_age"),
        F.count_if(age < 18).alias("_children"),
        F.count_if(age > 60).alias("_seniors"),
    )
    return agg.select(
        "department",
        "aged",
        "mean_age",
        F.col("median_age").cast("double"),
        pct_2dp(F.col("_children"), F.col("aged")).alias("children_pct"),
        pct_2dp(F.col("_seniors"), F.col("aged")).alias("seniors_pct"),
    )


def fee_percentiles_by_department(clean: DataFrame) -> DataFrame:
    """Nearest-rank 50th, 90th and 99th fee percentiles per department.

    ``percentile_disc`` keeps one counter per distinct fee (fees are cents in
    a bounded range), merges partial buffers, and always returns a fee that
    occurs.
    """
    fees = clean.where(F.col("registration_fee").isNotNull())

    def disc(p: float) -> Column:
        return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY registration_fee)").cast("decimal(12,2)")

    return fees.groupBy("department").agg(
        _n().alias("fees"), disc(0.5).alias("p50"), disc(0.9).alias("p90"), disc(0.99).alias("p99")
    )


def approx_fee_quantiles_by_department(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate fee quartiles and 90th percentile per department in one pass.

    A Greenwald-Khanna sketch per department (mergeable across tasks); its
    rank error is at most n / ``accuracy`` and it returns fees that occur.
    """
    fees = clean.where(F.col("registration_fee").isNotNull())
    q = F.percentile_approx("registration_fee", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = fees.groupBy("department").agg(_n().alias("fees"), q.alias("_q"))
    return agg.select(
        "department",
        "fees",
        *[F.col("_q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(("q25", "q50", "q75", "q90"))],
    )


def fee_histogram_by_department(clean: DataFrame, width: int = 10) -> DataFrame:
    """Rows and revenue per department and ``width``-yuan fee bucket."""
    fees = clean.where(F.col("registration_fee").isNotNull())
    bucket = (F.floor(F.col("registration_fee") / width) * width).cast("decimal(12,2)")
    return fees.groupBy("department", bucket.alias("bucket_start")).agg(
        _n().alias("registrations"), F.sum("registration_fee").cast("decimal(22,2)").alias("revenue")
    )


def department_catalog_report(clean: DataFrame, departments: DataFrame) -> DataFrame:
    """Every catalog department with volume, revenue and out-of-range fees; plus one row for the rest.

    Registrations are matched to the catalog (a small fixed table, joined by
    Spark's size-checked strategy), aggregated per catalog department, and
    the aggregate is joined back to the catalog so empty departments appear.
    """
    cat = departments.select(
        F.col("department").alias("_cat"), F.col("fee_min").alias("_lo"), F.col("fee_max").alias("_hi")
    )
    fee = F.col("registration_fee")
    matched = clean.join(cat, clean["department"] == cat["_cat"], "left")
    agg = matched.groupBy("_cat").agg(
        _n().alias("registrations"),
        F.sum(fee).alias("revenue"),
        F.count_if(F.col("_cat").isNotNull() & fee.isNotNull() & ((fee < F.col("_lo")) | (fee > F.col("_hi")))).alias(
            "out_of_range"
        ),
    )
    spark = clean.sparkSession
    other = spark.createDataFrame([(None, None, None)], "dept_code string, department string, name_en string")
    rows = departments.select("dept_code", "department", "name_en").unionByName(other)
    joined = rows.join(agg, rows["department"].eqNullSafe(agg["_cat"]), "left")
    return joined.select(
        "dept_code",
        "department",
        "name_en",
        F.coalesce("registrations", F.lit(0).cast("bigint")).alias("registrations"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.coalesce("out_of_range", F.lit(0).cast("bigint")).alias("out_of_range"),
    )


def unrostered_doctor_pairs(clean: DataFrame, doctors: DataFrame) -> DataFrame:
    """(department, doctor) pairs missing from the roster, and whether the doctor works elsewhere."""
    pairs = clean.groupBy("department", "doctor").agg(_n().alias("registrations"))
    roster = doctors.select(F.col("department").alias("_rd"), F.col("doctor").alias("_rn")).distinct()
    missing = pairs.join(
        roster, (pairs["department"] == roster["_rd"]) & (pairs["doctor"] == roster["_rn"]), "left_anti"
    )
    names = doctors.select(F.col("doctor").alias("_name"), F.lit(True).alias("_on_roster")).distinct()
    out = missing.join(names, missing["doctor"] == names["_name"], "left")
    return out.select(
        "department", "doctor", "registrations", F.coalesce("_on_roster", F.lit(False)).alias("doctor_elsewhere")
    )


def department_revenue_share(clean: DataFrame) -> DataFrame:
    """Revenue per department, its rank and its share of all revenue."""
    rev = clean.groupBy("department").agg(F.coalesce(F.sum("registration_fee"), F.lit(0)).alias("revenue"))
    everything = Window.partitionBy()
    total = F.sum("revenue").over(everything)
    return rev.select(
        "department",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        F.rank().over(everything.orderBy(F.col("revenue").desc())).cast("int").alias("revenue_rank"),
        F.when(total != 0, ratio_2dp(F.col("revenue"), total)).alias("share_pct"),
    )


def distinct_patients_by_department(clean: DataFrame) -> DataFrame:
    """Exact distinct identified patients per department and registrations per patient."""
    ident = identified()
    agg = clean.groupBy("department").agg(
        _n().alias("registrations"),
        F.count_distinct(F.when(ident, F.col("patient_id"))).alias("patients"),
        F.count_if(ident).alias("_identified_rows"),
    )
    return agg.select(
        "department", "registrations", "patients", mean_2dp(F.col("_identified_rows"), F.col("patients")).alias("per_patient")
    )


def approx_distinct_patients_by_department(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct identified patients per department.

    Each task keeps a fixed-size sketch per department, so the cost does
    not depend on how many patients a department has.
    """
    return clean.groupBy("department").agg(
        _n().alias("registrations"),
        F.approx_count_distinct(F.when(identified(), F.col("patient_id")), rsd).cast("double").alias("approx_patients"),
    )


def sample_by_department(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of (seed, record_id) mapped to [0, 1), so the same
    input, fraction and seed give the same sample whatever the partitioning,
    and every department is sampled at the same rate.
    """
    u = F.xxhash64(F.lit(seed), F.col("record_id")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return clean.where(u < F.lit(fraction))


_CLEAN = f"WITH {D.CLEAN_CTES}"
_ID = f"(patient_id IS NOT NULL AND patient_id <> {D.PLACEHOLDER})"

DOCTOR_RANK_IN_DEPARTMENT_SQL = f"""{_CLEAN},
p AS (SELECT department, doctor, count(*) AS registrations FROM clean GROUP BY ALL)
SELECT department, doctor, registrations,
       CAST(rank() OVER (PARTITION BY department ORDER BY registrations DESC) AS INTEGER) AS dept_rank,
       {D.pct('registrations', 'sum(registrations) OVER (PARTITION BY department)')} AS share_pct
FROM p
"""

TOP_DOCTORS_PER_DEPARTMENT_SQL = f"""{_CLEAN},
p AS (SELECT department, doctor, count(*) AS registrations FROM clean GROUP BY ALL)
SELECT department, position, doctor, registrations FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY department ORDER BY registrations DESC, doctor NULLS FIRST)
                 AS INTEGER) AS position FROM p)
WHERE position <= 3
"""

DOCTOR_MONTHLY_WORKLOAD_SQL = f"""{_CLEAN}
SELECT strftime(registration_time, '%Y-%m') AS month, department, doctor, count(*) AS registrations,
       CAST(sum(registration_fee) AS DECIMAL(22,2)) AS revenue, count(DISTINCT patient_id) AS patients
FROM clean WHERE registration_time IS NOT NULL GROUP BY ALL
"""

DEPARTMENT_DOCTOR_ROLLUP_SQL = f"""{_CLEAN}
SELECT CASE grouping(department, doctor) WHEN 0 THEN 'doctor' WHEN 1 THEN 'department' ELSE 'total' END AS level,
       department, doctor, count(*) AS registrations, CAST(sum(registration_fee) AS DECIMAL(22,2)) AS revenue
FROM clean GROUP BY ROLLUP (department, doctor)
"""

DEPARTMENT_GENDER_VISIT_CUBE_SQL = f"""{_CLEAN}
SELECT CASE WHEN grouping(department) = 1 THEN 'Y' ELSE 'N' END ||
       CASE WHEN grouping(gender) = 1 THEN 'Y' ELSE 'N' END ||
       CASE WHEN grouping(is_first_visit) = 1 THEN 'Y' ELSE 'N' END AS rolled,
       department, gender, is_first_visit, count(*) AS registrations
FROM clean GROUP BY CUBE (department, gender, is_first_visit)
"""

AGE_GENDER_CROSSTAB_SQL = f"""{_CLEAN},
b AS (SELECT {D.age_group('age', UNKNOWN_AGE_LABEL)} AS age_group, gender FROM clean)
SELECT k.age_group, CAST(count_if(b.gender = '男') AS BIGINT) AS male, CAST(count_if(b.gender = '女') AS BIGINT) AS female,
       CAST(count_if(b.age_group IS NOT NULL AND b.gender IS NULL) AS BIGINT) AS unknown,
       CAST(count(b.age_group) AS BIGINT) AS total
FROM (VALUES {', '.join(f"('{x}')" for x in BAND_LABELS + (UNKNOWN_AGE_LABEL,))}) k(age_group)
LEFT JOIN b ON b.age_group = k.age_group GROUP BY k.age_group ORDER BY k.age_group
"""

DEPARTMENT_AGE_PROFILE_SQL = f"""{_CLEAN}
SELECT department, count(age) AS aged, avg(age::DOUBLE) AS mean_age,
       CAST(quantile_cont(age, 0.5) AS DOUBLE) AS median_age,
       {D.pct('count_if(age < 18)', 'count(age)')} AS children_pct,
       {D.pct('count_if(age > 60)', 'count(age)')} AS seniors_pct
FROM clean GROUP BY department
"""

FEE_PERCENTILES_BY_DEPARTMENT_SQL = f"""{_CLEAN}
SELECT department, count(*) AS fees,
       CAST(quantile_disc(registration_fee, 0.5) AS DECIMAL(12,2)) AS p50,
       CAST(quantile_disc(registration_fee, 0.9) AS DECIMAL(12,2)) AS p90,
       CAST(quantile_disc(registration_fee, 0.99) AS DECIMAL(12,2)) AS p99
FROM clean WHERE registration_fee IS NOT NULL GROUP BY department
"""

FEE_HISTOGRAM_BY_DEPARTMENT_SQL = f"""{_CLEAN}
SELECT department, CAST(floor(registration_fee / 10) * 10 AS DECIMAL(12,2)) AS bucket_start,
       count(*) AS registrations, CAST(sum(registration_fee) AS DECIMAL(22,2)) AS revenue
FROM clean WHERE registration_fee IS NOT NULL GROUP BY ALL
"""

DEPARTMENT_CATALOG_REPORT_SQL = f"""{_CLEAN},
m AS (SELECT c.department AS cat, r.registration_fee AS fee, c.fee_min, c.fee_max
      FROM clean r LEFT JOIN departments c ON c.department = r.department),
a AS (SELECT cat, count(*) AS registrations, sum(fee) AS revenue,
             count_if(cat IS NOT NULL AND fee IS NOT NULL AND (fee < fee_min OR fee > fee_max)) AS out_of_range
      FROM m GROUP BY cat),
k AS (SELECT dept_code, department, name_en FROM departments
      UNION ALL SELECT NULL, NULL, NULL)
SELECT k.dept_code, k.department, k.name_en, CAST(coalesce(a.registrations, 0) AS BIGINT) AS registrations,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(22,2)) AS revenue, CAST(coalesce(a.out_of_range, 0) AS BIGINT) AS out_of_range
FROM k LEFT JOIN a ON k.department IS NOT DISTINCT FROM a.cat
"""

UNROSTERED_DOCTOR_PAIRS_SQL = f"""{_CLEAN},
p AS (SELECT department, doctor, count(*) AS registrations FROM clean GROUP BY ALL)
SELECT department, doctor, registrations,
       coalesce(doctor IN (SELECT doctor FROM doctors), false) AS doctor_elsewhere
FROM p WHERE NOT EXISTS (SELECT 1 FROM doctors d WHERE d.department = p.department AND d.doctor = p.doctor)
"""

DEPARTMENT_REVENUE_SHARE_SQL = f"""{_CLEAN},
r AS (SELECT department, coalesce(sum(registration_fee), 0) AS revenue FROM clean GROUP BY department)
SELECT department, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       {D.money_pct('revenue', 'sum(revenue) OVER ()')} AS share_pct
FROM r
"""

DISTINCT_PATIENTS_BY_DEPARTMENT_SQL = f"""{_CLEAN}
SELECT department, count(*) AS registrations,
       count(DISTINCT CASE WHEN {_ID} THEN patient_id END) AS patients,
       CAST({D.hundredths('CAST(count_if(' + _ID + ') AS HUGEINT) * 100',
                                    'count(DISTINCT CASE WHEN ' + _ID + ' THEN patient_id END)')} AS DECIMAL(12,2))
         AS per_patient
FROM clean GROUP BY department
"""
