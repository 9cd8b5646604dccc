"""Forecasts, fee anomaly scores and patient segments.

The fits here are closed-form statistics computed with Spark aggregations
(per-department weekday and month-of-year indices, least-squares trends,
robust medians and MADs), so they scale with the aggregation, not with a
single machine.  Patient segmentation uses Spark MLlib's distributed
k-means.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.functions import age_group
from clinicstats.operators.departments import identified
from clinicstats.operators.joins import join_null_safe
from clinicstats.sources.tables import cut_lineage

_Z95 = 1.959964


def _n() -> Column:
    return F.count(F.lit(1))


def daily_series(clean: DataFrame) -> DataFrame:
    """(department, date, x, y): daily rows per department over the input's whole date range, zeros filled."""
    timed = clean.where(F.col("registration_time").isNotNull())
    per_day = timed.groupBy("department", F.to_date("registration_time").alias("date")).agg(_n().alias("y"))
    everything = Window.partitionBy()
    bounded = per_day.select(
        "*", F.min("date").over(everything).alias("lo"), F.max("date").over(everything).alias("hi")
    )
    folded = bounded.groupBy("department").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "y"))).alias("m"), F.first("lo").alias("lo"),
        F.first("hi").alias("hi"),
    )
    cells = F.transform(
        F.sequence("lo", "hi"),
        lambda d: F.struct(
            d.alias("date"),
            F.datediff(d, F.col("lo")).alias("x"),
            F.coalesce(F.col("m")[d], F.lit(0).cast("bigint")).cast("double").alias("y"),
        ),
    )
    return folded.select("department", "hi", F.inline(cells))


def seasonal_trend_model(series: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per department: a trend, and weekday and month-of-year indices of the series without it.

    The trend is fitted first, so that growth over the year isn't taken for a
    season; it is fitted again once both indices are divided out.
    """
    s = series.withColumn("weekday", F.weekday("date") + 1).withColumn("moy", F.month("date"))
    line = s.groupBy("department").agg(
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("_slope"),
        F.coalesce(F.regr_intercept("y", "x"), F.avg("y")).alias("_start"),
        F.avg("y").alias("_mean"),
    )
    s = join_null_safe(s, line, ["department"])
    trend = F.greatest(F.col("_start") + F.col("_slope") * F.col("x"), 0.05 * F.col("_mean"))
    s = s.withColumn("_share", F.when(trend > 0, F.col("y") / trend).otherwise(F.lit(1.0)))
    wd = s.groupBy("department", "weekday").agg(F.avg("_share").alias("wd_index"))
    mo = s.groupBy("department", "moy").agg(F.avg("_share").alias("moy_index"))
    adj = join_null_safe(join_null_safe(s, wd, ["department", "weekday"]), mo, ["department", "moy"])
    factor = F.col("wd_index") * F.col("moy_index")
    adj = adj.withColumn("z", F.when(factor > 0, F.col("y") / factor).otherwise(F.col("_mean")))
    fit = adj.groupBy("department").agg(
        F.regr_slope("z", "x").alias("slope"),
        F.regr_intercept("z", "x").alias("intercept"),
        F.first("hi").alias("hi"),
        F.max("x").alias("x_max"),
        F.first("_mean").alias("mean_daily"),
    )
    resid = join_null_safe(adj, fit.select("department", "slope", "intercept"), ["department"]).select(
        "department", (F.col("z") - (F.col("intercept") + F.coalesce("slope", F.lit(0.0)) * F.col("x"))).alias("r")
    )
    spread = resid.groupBy("department").agg(F.stddev_samp("r").alias("resid_sd"))
    return join_null_safe(fit, spread, ["department"]), wd, mo


def forecast_daily_volume(clean: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Daily registrations per department for the ``horizon_days`` after the last date, with a 95% band.

    forecast = (intercept + slope * day) * weekday index * month-of-year
    index, where the trend is fitted to the series with both indices
    divided out.  A month of year absent from the history has index 1.
    """
    fit, wd, mo = seasonal_trend_model(daily_series(clean))
    future = fit.select(
        "*",
        F.explode(F.sequence(F.date_add("hi", 1), F.date_add("hi", horizon_days))).alias("date"),
    ).withColumn("x", F.col("x_max") + F.datediff("date", "hi"))
    future = future.withColumn("weekday", F.weekday("date") + 1).withColumn("moy", F.month("date"))
    future = join_null_safe(join_null_safe(future, wd, ["department", "weekday"], "left"), mo, ["department", "moy"], "left")
    factor = F.coalesce("wd_index", F.lit(1.0)) * F.coalesce("moy_index", F.lit(1.0))
    level = F.col("intercept") + F.coalesce("slope", F.lit(0.0)) * F.col("x")
    band = _Z95 * F.coalesce("resid_sd", F.lit(0.0)) * factor
    point = F.greatest(level * factor, F.lit(0.0))
    return future.select(
        "department",
        "date",
        F.col("weekday").cast("int").alias("weekday"),
        point.alias("forecast"),
        F.greatest(point - band, F.lit(0.0)).alias("lower"),
        (point + band).alias("upper"),
    )


def forecast_hourly_load(clean: DataFrame, weeks: int = 8, horizon_days: int = 7) -> DataFrame:
    """Registrations per department and hour for each of the next ``horizon_days`` days.

    Each (department, weekday, hour) slot is forecast by its mean over the
    last ``weeks`` weeks of history (days without rows count as zero),
    scaled by the department's recent trend: the daily rate of its last four
    weeks over that of all ``weeks``.  The ratio is ``weeks`` / 4 at most, so
    a department that has only just opened isn't forecast out of proportion.
    """
    timed = clean.where(F.col("registration_time").isNotNull())
    everything = Window.partitionBy()
    rows = timed.select(
        "department", F.to_date("registration_time").alias("date"), F.hour("registration_time").alias("hour")
    )
    per_slot = rows.groupBy("department", "date", "hour").agg(_n().alias("n"))
    bounded = per_slot.withColumn("hi", F.max("date").over(everything))
    recent = F.col("date") > F.date_sub("hi", weeks * 7)
    slot = bounded.where(recent).groupBy("department", (F.weekday("date") + 1).alias("weekday"), "hour").agg(
        (F.sum("n") / F.lit(float(weeks))).alias("slot_mean")
    )
    last4 = F.sum(F.when(F.col("date") > F.date_sub("hi", 28), F.col("n")).otherwise(0))
    whole = F.sum(F.when(recent, F.col("n")).otherwise(0))
    trend = bounded.groupBy("department").agg(
        F.when(whole > 0, (last4 / 28.0) / (whole / (weeks * 7.0))).otherwise(F.lit(1.0)).alias("trend"),
        F.first("hi").alias("hi"),
    )
    # Every department has all 24 hours of every day; a slot without recent rows is forecast as 0.
    ahead = F.sequence(F.date_add("hi", 1), F.date_add("hi", horizon_days))
    slots = (
        trend.select("department", "trend", F.explode(ahead).alias("date"))
        .withColumn("weekday", F.weekday("date") + 1)
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    future = join_null_safe(slots, slot, ["department", "weekday", "hour"], "left")
    return future.select(
        "department",
        "date",
        F.col("hour").cast("int").alias("hour"),
        (F.coalesce("slot_mean", F.lit(0.0)) * F.col("trend")).alias("forecast"),
    )


def _robust_stats(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Median and median absolute deviation of the fee per group, exact.

    Equal fees of a group are counted first, so the medians see each distinct fee once.
    """
    fees = rows.groupBy(*keys, "registration_fee").agg(_n().alias("_times"))
    med = fees.groupBy(*keys).agg(
        F.percentile("registration_fee", 0.5, F.col("_times")).alias(f"{prefix}_median"), F.sum("_times").alias(f"{prefix}_n")
    )
    dev = join_null_safe(fees, med, keys).select(
        *keys, F.abs(F.col("registration_fee") - F.col(f"{prefix}_median")).alias("_dev"), "_times"
    )
    mad = dev.groupBy(*keys).agg(F.percentile("_dev", 0.5, F.col("_times")).alias(f"{prefix}_mad"))
    return join_null_safe(med, mad, keys)


# Groups a fee is compared with; the department comes first, as the others lean on it.
ANOMALY_GROUPS = {
    "department": ["department"],
    "doctor": ["department", "doctor"],
    "age": ["department", "age_band"],
    "hour": ["department", "hour"],
}
# The department's figures count as this many fees of each smaller group.
DEPARTMENT_WEIGHT = 20
ANOMALY_THRESHOLD = 3.5


def fee_anomaly_scores(clean: DataFrame, departments: DataFrame) -> DataFrame:
    """Robust z-score of each fee against its department, doctor, age band and hour peers.

    For each peer group, z = |fee - median| / (1.4826 * MAD); the score is the
    largest such z.  Median and MAD are blended with the department's, the more
    so the fewer fees the group has.  A fee outside the department's catalog
    range is flagged too.  Every registration with a fee gets a row.
    """
    narrow = clean.where(F.col("registration_fee").isNotNull()).select(
        "record_id",
        "department",
        "doctor",
        "age",
        age_group("age", "未知").alias("age_band"),
        F.hour("registration_time").alias("hour"),
        "registration_fee",
    )
    rows = cut_lineage(narrow, "fees")
    scored = rows
    zs = []
    for name, keys in ANOMALY_GROUPS.items():
        stats = _robust_stats(rows, keys, name)
        scored = join_null_safe(scored, stats, keys, "left")
        own = F.col(f"{name}_n") / (F.col(f"{name}_n") + DEPARTMENT_WEIGHT)
        median, mad = (own * F.col(f"{name}_{of}") + (1 - own) * F.col(f"department_{of}") for of in ("median", "mad"))
        zs.append(F.when(mad > 0, F.abs(F.col("registration_fee").cast("double") - median) / (1.4826 * mad)))
    cat = departments.select(F.col("department"), F.col("fee_min"), F.col("fee_max"))
    scored = scored.join(cat, "department", "left")
    score = F.greatest(*[F.coalesce(z, F.lit(0.0)) for z in zs])
    out_of_range = F.coalesce(
        (F.col("registration_fee") < F.col("fee_min")) | (F.col("registration_fee") > F.col("fee_max")), F.lit(False)
    )
    return scored.select(
        "record_id",
        "department",
        "doctor",
        "registration_fee",
        F.col("doctor_median").cast("decimal(12,2)").alias("expected_fee"),
        score.alias("score"),
        out_of_range.alias("out_of_catalog_range"),
        ((score > ANOMALY_THRESHOLD) | out_of_range).alias("is_anomaly"),
    )


# K-means stops once no centre moves; this only ends a fit that never settles.
MOST_ITERATIONS = 500
SEGMENT_FEATURES = ("log_visits", "departments", "mean_fee", "mean_age", "log_total_fee", "span_days")


def patient_features(clean: DataFrame) -> DataFrame:
    """One feature row per real patient: visit frequency, breadth, fees, age and span."""
    rows = clean.where(identified())
    f = rows.groupBy("patient_id").agg(
        _n().alias("visits"),
        F.count_distinct("department").alias("departments"),
        F.avg(F.col("registration_fee").cast("double")).alias("mean_fee"),
        F.avg(F.col("age").cast("double")).alias("mean_age"),
        F.sum(F.col("registration_fee").cast("double")).alias("total_fee"),
        F.datediff(F.max("registration_time"), F.min("registration_time")).alias("span_days"),
    )
    return f.select(
        "patient_id",
        "visits",
        F.log1p("visits").alias("log_visits"),
        F.col("departments").cast("double").alias("departments"),
        F.coalesce("mean_fee", F.lit(0.0)).alias("mean_fee"),
        "mean_age",
        F.log1p(F.coalesce("total_fee", F.lit(0.0))).alias("log_total_fee"),
        F.coalesce(F.col("span_days").cast("double"), F.lit(0.0)).alias("span_days"),
    )


def patient_segments(clean: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster real patients into ``k`` behavioural segments with distributed k-means.

    Features are standardized; a missing mean age takes the overall mean.
    Returns patient_id, segment and the raw features.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    feats = cut_lineage(patient_features(clean), "patient-features")
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=["mean_age"], outputCols=["mean_age_filled"], strategy="mean"),
            VectorAssembler(
                inputCols=[c if c != "mean_age" else "mean_age_filled" for c in SEGMENT_FEATURES], outputCol="_raw"
            ),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=MOST_ITERATIONS),
        ]
    )
    model = pipeline.fit(feats)
    if model.stages[-1].summary.numIter >= MOST_ITERATIONS:
        warnings.warn(f"patient segments still moved after {MOST_ITERATIONS} iterations", stacklevel=2)
    return model.transform(feats).select(
        "patient_id", F.col("segment").cast("int").alias("segment"), "visits", *SEGMENT_FEATURES[1:]
    )
