"""How likely a patient is to come back within 30 days of a visit.

A logistic regression learns from the earliest visits.  Its scores are
calibrated on later ones and can be judged on later ones still, as forecasts
for new visits will be.  No visit is learned from whose 30 days reach into
the next period.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.functions.timetext import wall_micros
from clinicstats.operators.patients import timed_patient_rows
from clinicstats.sources.tables import cut_lineage

RETURN_DAYS = 30
# Of the days with known outcomes, the first part is learned from and the second calibrates.
LEARN_UNTIL, CALIBRATE_UNTIL = 0.6, 0.8
NUMBERS = ("earlier_visits", "days_since_last", "is_first", "returned_before", "age", "no_age", "fee", "days_known")
_MICROS_PER_DAY = 24 * 3_600_000_000


def visits_with_history(clean: DataFrame) -> DataFrame:
    """Visits of identified patients with what was known of the patient, and whether they came back.

    A patient's visits are summed up by day, and a window over the days tells
    what came before and after.  A patient has few rows there however many
    visits there are.  Visits of the same day know nothing of each other, and
    ``returned`` says whether another day's visit followed within 30 days;
    it is NULL while that is still open.  The visits are stored first, as
    three steps read them.
    """
    visits = timed_patient_rows(clean).select(
        "record_id", "patient_id", F.to_date("registration_time").alias("day"), "department", "age", "registration_fee"
    )
    visits = cut_lineage(visits, "patient-visits")
    days = visits.groupBy("patient_id", "day").agg(F.count(F.lit(1)).alias("visits"))
    w = Window.partitionBy("patient_id").orderBy("day")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.datediff("day", F.lag("day").over(w))
    known = days.withColumn("gap", gap).select(
        "patient_id",
        "day",
        F.coalesce(F.sum("visits").over(before), F.lit(0)).alias("earlier"),
        F.col("gap"),
        F.datediff("day", F.min("day").over(before)).alias("since_first"),
        F.coalesce(F.count_if(F.col("gap") <= RETURN_DAYS).over(w), F.lit(0)).alias("returns"),
        F.datediff(F.lead("day").over(w), "day").alias("next_gap"),
    )
    last_day = visits.agg(F.max("day")).scalar()
    came = F.coalesce(F.col("next_gap") <= RETURN_DAYS, F.lit(False))
    over = F.date_add("day", RETURN_DAYS) <= last_day
    return visits.join(known, ["patient_id", "day"]).select(
        "record_id",
        "patient_id",
        "day",
        "department",
        F.log1p("earlier").alias("earlier_visits"),
        F.log1p(F.coalesce("gap", F.lit(0))).alias("days_since_last"),
        F.col("gap").isNull().cast("double").alias("is_first"),
        F.log1p("returns").alias("returned_before"),
        (F.coalesce("age", F.lit(0)) / 100).alias("age"),
        F.col("age").isNull().cast("double").alias("no_age"),
        F.log1p(F.greatest(F.coalesce(F.col("registration_fee").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("fee"),
        (F.coalesce("since_first", F.lit(0)) / 365).alias("days_known"),
        F.when(over, came.cast("double")).alias("returned"),
    )


def _log_odds(probability: Column) -> Column:
    kept = F.least(F.greatest(probability, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(kept / (1 - kept))


def return_probabilities(clean: DataFrame) -> DataFrame:
    """``return_probability`` of every visit of an identified patient.

    Other columns: record_id, patient_id, department, visit date, ``returned``
    (NULL while open) and ``period``: learned, calibrated, judged, or open.
    Without both outcomes to learn from, everyone gets the share that returned.
    """
    rows = cut_lineage(visits_with_history(clean), "visits")
    bounds = rows.where("returned IS NOT NULL").agg(F.min("day").alias("lo"), F.datediff(F.max("day"), F.min("day")).alias("days")).first()
    start, days = bounds["lo"], bounds["days"] or 0
    first, second = (F.date_add(F.lit(start).cast("date"), int(days * share)) for share in (LEARN_UNTIL, CALIBRATE_UNTIL))
    period = F.when(F.col("returned").isNull(), "open").when(F.col("day") < first, "learned").when(F.col("day") < second, "calibrated").otherwise("judged")
    rows = rows.withColumn("period", period)
    # Outcomes must be known before the next period begins.
    past = lambda name, end: rows.where((F.col("period") == name) & (F.date_add("day", RETURN_DAYS) < end))
    learned, later = past("learned", first), past("calibrated", second)
    kept = ["record_id", "patient_id", "department", F.col("day").alias("visit_date")]
    if any(part.agg(F.count_distinct("returned")).first()[0] < 2 for part in (learned, later)):
        share = rows.agg(F.coalesce(F.avg("returned"), F.lit(0.0))).first()[0]
        return rows.select(*kept, F.lit(share).alias("return_probability"), F.col("returned").cast("boolean"), "period")
    model = Pipeline(stages=[
        StringIndexer(inputCol="department", outputCol="_department", handleInvalid="keep"),
        OneHotEncoder(inputCol="_department", outputCol="_departments"),
        VectorAssembler(inputCols=[*NUMBERS, "_departments"], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="returned", regParam=1e-4, probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_class"),
    ]).fit(learned)
    odds = VectorAssembler(inputCols=["_odds"], outputCol="_score")

    def scored(visits: DataFrame) -> DataFrame:
        chance = vector_to_array("_probability")[1]
        return odds.transform(model.transform(visits).withColumn("_odds", _log_odds(chance)).drop("_probability", "_raw", "_class"))

    calibration = LogisticRegression(featuresCol="_score", labelCol="returned", probabilityCol="_probability").fit(scored(later))
    out = calibration.transform(scored(rows))
    return out.select(*kept, vector_to_array("_probability")[1].alias("return_probability"), F.col("returned").cast("boolean"), "period")
