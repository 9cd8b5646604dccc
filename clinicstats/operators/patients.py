"""Patient-level analytics over clean current registrations.

All jobs here leave out rows without a real patient id (NULL or the
placeholder ``P0000000000``, which gathers a tenth of all rows), so the
per-patient windows below partition on keys holding a handful of visits
each.  Orders within a patient are by registration time, then record_id,
which is unique in the current table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.functions import duckdb_sql as D
from clinicstats.functions import pct_2dp
from clinicstats.functions.timetext import wall_micros
from clinicstats.operators.departments import identified
from clinicstats.sources.tables import cut_lineage

# Visit-count buckets of the per-patient histogram: (label, lowest, highest); None is open.
VISIT_BUCKETS = (
    ("1", 1, 1),
    ("2", 2, 2),
    ("3", 3, 3),
    ("4-5", 4, 5),
    ("6-10", 6, 10),
    ("11-20", 11, 20),
    ("21+", 21, None),
)

# Gaps, in hours, for revisits and care episodes.
REVISIT_HOURS = 720
EPISODE_GAP_HOURS = 168

_MICROS_PER_HOUR = 3600 * 1_000_000


def _n() -> Column:
    return F.count(F.lit(1))


def identified_rows(clean: DataFrame) -> DataFrame:
    """Rows of real patients."""
    return clean.where(identified())


def timed_patient_rows(clean: DataFrame) -> DataFrame:
    """Rows of real patients that have a registration time."""
    return clean.where(identified() & F.col("registration_time").isNotNull())


def patient_visit_summary(clean: DataFrame) -> DataFrame:
    """One row per real patient: visits, departments, first and last visit time, fees."""
    return identified_rows(clean).groupBy("patient_id").agg(
        _n().alias("visits"),
        F.count_distinct("department").alias("departments"),
        F.min("registration_time").alias("first_visit_time"),
        F.max("registration_time").alias("last_visit_time"),
        F.sum("registration_fee").cast("decimal(22,2)").alias("total_fee"),
    )


def _bucket(visits: Column) -> Column:
    expr = None
    for label, lo, hi in VISIT_BUCKETS:
        cond = visits >= lo if hi is None else visits.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def visits_per_patient_histogram(summary: DataFrame) -> DataFrame:
    """Patients and their visits per visit-count bucket; all seven buckets present."""
    spark = summary.sparkSession
    rows = summary.select(_bucket(F.col("visits")).alias("bucket"), F.lit(1).cast("bigint").alias("p"), "visits")
    fill = spark.createDataFrame([(b[0], 0, 0) for b in VISIT_BUCKETS], "bucket string, p bigint, visits bigint")
    order = F.array_position(F.array(*[F.lit(b[0]) for b in VISIT_BUCKETS]), F.col("bucket"))
    agg = rows.unionByName(fill).groupBy("bucket").agg(
        F.sum("p").alias("patients"), F.sum("visits").cast("bigint").alias("visits")
    )
    return agg.orderBy(order).select("bucket", "patients", "visits")


def top_patients_by_visits(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` patients with the most visits (ties by patient_id), ranked 1..k."""
    head = summary.orderBy(F.col("visits").desc(), F.col("patient_id").asc()).limit(k)
    w = Window.orderBy(F.col("visits").desc(), F.col("patient_id").asc())
    return head.select(
        F.row_number().over(w).cast("int").alias("rank"), "patient_id", "visits", "departments", "total_fee"
    ).orderBy("rank")


# --- time-ordered patient histories, split into time buckets ------------------------
#
# Ordering a patient's whole history in one window puts all of that patient's
# rows in one task.  The jobs below instead work per (patient, time bucket):
# rows are ordered only inside their bucket, and each bucket is summarised
# (first and last visit, count).  A window over the summaries -- at most one
# row per patient and hour, or per week and department for episodes, a
# calendar-sized number even for a patient with a huge share of all rows --
# stitches consecutive buckets together.  Bucket order agrees with
# (time, record_id) order because buckets are time ranges.


def _bucketed(clean: DataFrame, hours: int = 1) -> DataFrame:
    """Timed rows of real patients with ``_bucket``: whole spans of ``hours`` wall-clock hours since 1970."""
    rows = timed_patient_rows(clean)
    return rows.withColumn("_bucket", F.floor(wall_micros("registration_time") / F.lit(hours * _MICROS_PER_HOUR)))


def _bucket_summaries(rows: DataFrame, visit: Column, *split_by: str) -> DataFrame:
    """Per (patient, bucket) and value of ``split_by``: first and last visit, visit count.

    ``visit`` is a struct of what is kept of a visit, its time first.
    """
    return rows.groupBy("patient_id", "_bucket", *split_by).agg(
        F.min(visit).alias("_first"), F.max(visit).alias("_last"), F.count(F.lit(1)).alias("_visits")
    )


def revisit_within_30_days(clean: DataFrame, hours: int = REVISIT_HOURS) -> DataFrame:
    """Per department, visits followed by a visit of the same patient within ``hours``.

    A visit is revisited when the patient's next strictly later visit is at
    most ``hours`` later.  Inside a one-hour bucket any later visit in the
    same bucket qualifies; the bucket's last time looks at the first visit of
    the patient's next bucket.
    """
    rows = cut_lineage(_bucketed(clean).select("patient_id", "_bucket", "registration_time", "department"), "visits")
    times = rows.groupBy("patient_id", "_bucket").agg(
        F.min("registration_time").alias("_bucket_first"), F.max("registration_time").alias("_bucket_last")
    )
    summary = times.select(
        "patient_id",
        "_bucket",
        "_bucket_last",
        F.lead("_bucket_first").over(Window.partitionBy("patient_id").orderBy("_bucket")).alias("_next"),
    )
    joined = rows.join(summary, ["patient_id", "_bucket"])
    t = wall_micros("registration_time")
    revisited = (F.col("registration_time") < F.col("_bucket_last")) | F.coalesce(
        wall_micros("_next") - t <= hours * _MICROS_PER_HOUR, F.lit(False)
    )
    agg = joined.groupBy("department").agg(_n().alias("visits"), F.count_if(revisited).alias("revisited"))
    return agg.select("department", "visits", "revisited", pct_2dp(F.col("revisited"), F.col("visits")).alias("revisit_pct"))


def department_transitions(clean: DataFrame) -> DataFrame:
    """Moves from one department to the next between consecutive visits of a patient.

    Pairs inside a bucket come from a window over the bucket only; the pair
    that crosses from one bucket to the next joins the previous bucket's
    last visit with this bucket's first.
    """
    rows = cut_lineage(_bucketed(clean).select("patient_id", "_bucket", "registration_time", "record_id", "department"), "visits")
    inside = Window.partitionBy("patient_id", "_bucket").orderBy("registration_time", "record_id")
    prev = F.lag(F.struct(F.col("department").alias("d"))).over(inside)
    within = (
        rows.select(prev.alias("_prev"), F.col("department").alias("to_department"))
        .where(F.col("_prev").isNotNull())
        .select(F.col("_prev.d").alias("from_department"), "to_department")
    )
    across = (
        _bucket_summaries(rows, F.struct("registration_time", "record_id", "department"))
        .withColumn("_prev_last", F.lag("_last").over(Window.partitionBy("patient_id").orderBy("_bucket")))
        .where(F.col("_prev_last").isNotNull())
        .select(
            F.col("_prev_last.department").alias("from_department"),
            F.col("_first.department").alias("to_department"),
        )
    )
    return within.unionByName(across).groupBy("from_department", "to_department").agg(_n().alias("transitions"))


def care_episodes(clean: DataFrame, gap_hours: int = EPISODE_GAP_HOURS) -> DataFrame:
    """Group each patient's visits into episodes split by gaps of more than ``gap_hours``.

    Buckets are as wide as the gap, so none holds a longer one and an episode
    is a run of buckets: a bucket opens a new episode when it is the patient's
    first or starts more than ``gap_hours`` after the patient's last visit
    before it.  Buckets are summed up by department, so that an episode's
    departments are counted from the same summaries as its visits.  Episodes
    are numbered by a running sum over buckets, the same for all departments.
    """
    rows = cut_lineage(_bucketed(clean, gap_hours).select("patient_id", "_bucket", "registration_time", "department"), "visits")
    before = Window.partitionBy("patient_id").orderBy("_bucket", "_first").rowsBetween(Window.unboundedPreceding, -1)
    summary = _bucket_summaries(rows, F.struct("registration_time"), "department").withColumn("_prev_last", F.max("_last").over(before))
    gap = wall_micros("_first.registration_time") - wall_micros("_prev_last.registration_time")
    starts = summary.withColumn(
        "_start", F.when(F.col("_prev_last").isNull() | (gap > gap_hours * _MICROS_PER_HOUR), 1).otherwise(0)
    )
    w = Window.partitionBy("patient_id").orderBy("_bucket").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = starts.withColumn("episode_no", F.sum("_start").over(w).cast("int"))
    return numbered.groupBy("patient_id", "episode_no").agg(
        F.min("_first")["registration_time"].alias("start_time"),
        F.max("_last")["registration_time"].alias("end_time"),
        F.sum("_visits").alias("visits"),
        F.count_distinct("department").alias("departments"),
    )


def first_visit_flag_audit(clean: DataFrame) -> DataFrame:
    """Per department: rows whose first-visit flag disagrees with the patient's history.

    The patient's earliest visit is a MIN aggregation (partial per task),
    joined back on patient_id; adaptive execution splits a skewed join
    partition.
    """
    rows = timed_patient_rows(clean).where(F.col("is_first_visit").isNotNull())
    earliest = rows.groupBy("patient_id").agg(F.min(F.struct("registration_time", "record_id")).alias("_e"))
    flagged = rows.join(earliest, "patient_id").withColumn(
        "_earliest", F.col("record_id") == F.col("_e.record_id")
    )
    agg = flagged.groupBy("department").agg(
        _n().alias("rows"),
        F.count_if(F.col("is_first_visit") & ~F.col("_earliest")).alias("flagged_first_not_earliest"),
        F.count_if(~F.col("is_first_visit") & F.col("_earliest")).alias("earliest_flagged_return"),
    )
    return agg.select(
        "department",
        "rows",
        "flagged_first_not_earliest",
        "earliest_flagged_return",
        pct_2dp(F.col("flagged_first_not_earliest") + F.col("earliest_flagged_return"), F.col("rows")).alias(
            "mismatch_pct"
        ),
    )


def patient_attribute_conflicts(clean: DataFrame) -> DataFrame:
    """Real patients recorded with more than one gender or more than one name."""
    agg = identified_rows(clean).groupBy("patient_id").agg(
        F.array_sort(F.collect_set("gender")).alias("genders"),
        F.array_sort(F.collect_set("patient_name")).alias("names"),
        _n().alias("rows"),
    )
    return agg.where((F.size("genders") > 1) | (F.size("names") > 1))


def patient_identity_clusters(clean: DataFrame) -> DataFrame:
    """Connected components of patient ids linked by a shared (name, gender, birth year).

    The links form a bipartite graph between patient ids and signatures;
    it is never expanded into patient pairs.  Signatures of a single patient
    link nothing and are left out, and the others go by their smallest
    patient id, so the rounds see only patients that have links.  Each round (1) gives every
    signature the smallest label of its patients and every patient the
    smallest label of its signatures -- two joins and two MIN aggregations,
    where partial aggregation absorbs a signature shared by very many ids --
    and (2) short-cuts labels: a patient takes the label of its label, which
    halves label chains and bounds the rounds by the logarithm of the
    longest chain.  Labels only decrease and the rounds continue until none
    changes; each round's labels are stored in shared storage to cut the lineage.
    Besides a patient, the patient's current label (the root of its tree)
    is lowered to the smallest label seen on its signatures, so a whole
    tree moves at once.
    """
    rows = identified_rows(clean)
    birth_year = F.year("registration_time") - F.col("age")
    sig = F.when(
        F.col("patient_name").isNotNull() & F.col("gender").isNotNull() & birth_year.isNotNull(),
        F.struct(F.col("patient_name").alias("n"), F.col("gender").alias("g"), birth_year.alias("y")),
    )
    pairs = cut_lineage(rows.select("patient_id", sig.alias("sig")).distinct(), "signatures")
    holders = pairs.where("sig IS NOT NULL").groupBy("sig").agg(F.min("patient_id").alias("_first"), F.max("patient_id").alias("_last"))
    shared = pairs.join(holders.where("_first < _last"), "sig")
    edges = cut_lineage(shared.select("patient_id", F.col("_first").alias("sig")).distinct(), "edges")
    labels = cut_lineage(edges.select("patient_id").distinct().withColumn("label", F.col("patient_id")), "labels")
    while True:
        linked = edges.join(labels, "patient_id")
        sig_min = linked.groupBy("sig").agg(F.min("label").alias("_m"))
        offers = linked.join(sig_min, "sig")
        reached = offers.groupBy("patient_id").agg(F.min("_m").alias("_reached"))
        hooks = (
            offers.where(F.col("_m") < F.col("label"))
            .groupBy(F.col("label").alias("patient_id"))
            .agg(F.min("_m").alias("_hook"))
        )
        hooked = (
            labels.join(reached, "patient_id", "left")
            .join(hooks, "patient_id", "left")
            .select(
                "patient_id",
                F.least("label", F.coalesce("_reached", "label"), F.coalesce("_hook", "label")).alias("label"),
            )
        )
        parents = hooked.select(F.col("patient_id").alias("label"), F.col("label").alias("_grand"))
        new = cut_lineage(
            hooked.join(parents, "label", "left").select(
                "patient_id", F.least("label", F.coalesce("_grand", "label")).alias("label")
            ),
            "labels",
        )
        changed = new.join(labels.withColumnRenamed("label", "_old"), "patient_id").where(
            F.col("label") != F.col("_old")
        )
        labels = new
        if changed.isEmpty():
            break
    clusters = labels.join(labels.groupBy("label").agg(_n().alias("_size")), "label")
    return pairs.select("patient_id").distinct().join(clusters, "patient_id", "left").select(
        "patient_id",
        F.coalesce("label", "patient_id").alias("cluster_id"),
        F.coalesce("_size", F.lit(1)).cast("bigint").alias("cluster_size"),
    )


_CLEAN = f"WITH {D.CLEAN_CTES}"
_ID = f"(patient_id IS NOT NULL AND patient_id <> {D.PLACEHOLDER})"
_TIMED = f"{_ID} AND registration_time IS NOT NULL"

PATIENT_VISIT_SUMMARY_SQL = f"""{_CLEAN}
SELECT patient_id, count(*) AS visits, count(DISTINCT department) AS departments,
       min(registration_time) AS first_visit_time, max(registration_time) AS last_visit_time,
       CAST(sum(registration_fee) AS DECIMAL(22,2)) AS total_fee
FROM clean WHERE {_ID} GROUP BY patient_id
"""

_BUCKET_SQL = "CASE " + " ".join(
    f"WHEN visits >= {lo} THEN '{label}'" if hi is None else f"WHEN visits BETWEEN {lo} AND {hi} THEN '{label}'"
    for label, lo, hi in VISIT_BUCKETS
) + " END"

VISITS_PER_PATIENT_HISTOGRAM_SQL = f"""WITH s AS ({PATIENT_VISIT_SUMMARY_SQL.replace('WITH ', 'WITH ', 1)}),
b AS (SELECT {_BUCKET_SQL} AS bucket, visits FROM s)
SELECT k.bucket, CAST(count(b.bucket) AS BIGINT) AS patients, CAST(coalesce(sum(b.visits), 0) AS BIGINT) AS visits
FROM (VALUES {', '.join(f"('{b[0]}', {i})" for i, b in enumerate(VISIT_BUCKETS))}) k(bucket, pos)
LEFT JOIN b ON b.bucket = k.bucket GROUP BY k.bucket, k.pos ORDER BY k.pos
"""

TOP_PATIENTS_BY_VISITS_SQL = f"""WITH s AS ({PATIENT_VISIT_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY visits DESC, patient_id) AS INTEGER) AS rank,
       patient_id, visits, departments, total_fee
FROM s ORDER BY rank LIMIT 20
"""

REVISIT_WITHIN_30_DAYS_SQL = f"""{_CLEAN},
r AS (SELECT * FROM clean WHERE {_TIMED}),
f AS (SELECT a.department,
             EXISTS (SELECT 1 FROM r b WHERE b.patient_id = a.patient_id AND b.registration_time > a.registration_time
                     AND b.registration_time <= a.registration_time + INTERVAL 720 HOUR) AS revisited
      FROM r a)
SELECT department, count(*) AS visits, count_if(revisited) AS revisited,
       {D.pct('count_if(revisited)', 'count(*)')} AS revisit_pct
FROM f GROUP BY department
"""

DEPARTMENT_TRANSITIONS_SQL = f"""{_CLEAN},
o AS (SELECT department,
             lag(department) OVER w AS prev, row_number() OVER w AS pos
      FROM clean WHERE {_TIMED}
      WINDOW w AS (PARTITION BY patient_id ORDER BY registration_time, record_id))
SELECT prev AS from_department, department AS to_department, count(*) AS transitions
FROM o WHERE pos > 1 GROUP BY ALL
"""

CARE_EPISODES_SQL = f"""{_CLEAN},
o AS (SELECT patient_id, department, registration_time,
             CASE WHEN lag(registration_time) OVER w IS NULL
                    OR registration_time - lag(registration_time) OVER w > INTERVAL 168 HOUR THEN 1 ELSE 0 END AS s,
             record_id
      FROM clean WHERE {_TIMED}
      WINDOW w AS (PARTITION BY patient_id ORDER BY registration_time, record_id)),
e AS (SELECT *, CAST(sum(s) OVER (PARTITION BY patient_id ORDER BY registration_time, record_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS episode_no FROM o)
SELECT patient_id, episode_no, min(registration_time) AS start_time, max(registration_time) AS end_time,
       count(*) AS visits, count(DISTINCT department) AS departments
FROM e GROUP BY patient_id, episode_no
"""

FIRST_VISIT_FLAG_AUDIT_SQL = f"""{_CLEAN},
o AS (SELECT department, is_first_visit,
             row_number() OVER (PARTITION BY patient_id ORDER BY registration_time, record_id) = 1 AS earliest
      FROM clean WHERE {_TIMED} AND is_first_visit IS NOT NULL)
SELECT department, count(*) AS rows,
       count_if(is_first_visit AND NOT earliest) AS flagged_first_not_earliest,
       count_if(NOT is_first_visit AND earliest) AS earliest_flagged_return,
       {D.pct('count_if(is_first_visit AND NOT earliest) + count_if(NOT is_first_visit AND earliest)', 'count(*)')}
         AS mismatch_pct
FROM o GROUP BY department
"""

PATIENT_ATTRIBUTE_CONFLICTS_SQL = f"""{_CLEAN},
a AS (SELECT patient_id, list_sort(list_distinct(list(gender))) AS genders,
             list_sort(list_distinct(list(patient_name))) AS names, count(*) AS rows
      FROM clean WHERE {_ID} GROUP BY patient_id)
SELECT * FROM a WHERE len(genders) > 1 OR len(names) > 1
"""

PATIENT_IDENTITY_CLUSTERS_SQL = f"""WITH RECURSIVE {D.CLEAN_CTES},
k AS (SELECT * FROM clean WHERE {_ID}),
e AS (SELECT DISTINCT patient_id, patient_name, gender, year(registration_time) - age AS y FROM k
      WHERE patient_name IS NOT NULL AND gender IS NOT NULL AND registration_time IS NOT NULL AND age IS NOT NULL),
l AS (SELECT DISTINCT x.patient_id AS a, z.patient_id AS b FROM e x JOIN e z USING (patient_name, gender, y)),
reach(a, b) AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM reach r JOIN l ON l.a = r.b),
p AS (SELECT DISTINCT patient_id FROM k),
c AS (SELECT p.patient_id, least(p.patient_id, coalesce(min(reach.b), p.patient_id)) AS cluster_id
      FROM p LEFT JOIN reach ON reach.a = p.patient_id GROUP BY p.patient_id)
SELECT patient_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
"""


def doctor_new_patient_share(clean: DataFrame) -> DataFrame:
    """Per (department, doctor): visits of real patients and how many were the patient's first visit.

    "First" comes from the patient's own history (earliest time, then
    record_id), not from the desk's flag; the earliest visit is a MIN
    aggregation joined back on patient_id.
    """
    rows = timed_patient_rows(clean)
    earliest = rows.groupBy("patient_id").agg(F.min(F.struct("registration_time", "record_id")).alias("_e"))
    marked = rows.join(earliest, "patient_id").withColumn("_first", F.col("record_id") == F.col("_e.record_id"))
    agg = marked.groupBy("department", "doctor").agg(_n().alias("visits"), F.count_if("_first").alias("new_patients"))
    return agg.select(
        "department", "doctor", "visits", "new_patients", pct_2dp(F.col("new_patients"), F.col("visits")).alias("new_pct")
    )


DOCTOR_NEW_PATIENT_SHARE_SQL = f"""{_CLEAN},
o AS (SELECT department, doctor,
             row_number() OVER (PARTITION BY patient_id ORDER BY registration_time, record_id) = 1 AS first_visit
      FROM clean WHERE {_TIMED})
SELECT department, doctor, count(*) AS visits, count_if(first_visit) AS new_patients,
       {D.pct('count_if(first_visit)', 'count(*)')} AS new_pct
FROM o GROUP BY ALL
"""
