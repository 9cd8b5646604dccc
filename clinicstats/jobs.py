"""Named jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the stored tables as ``<name>.parquet``
(``registrations``, ``registration_uploads``, ``departments``, ``doctors``).
Each job reads the whole tables it needs and returns a lazy DataFrame; jobs
that also write tables write them under a fresh folder in the session's
shared storage (see ``clinicstats.sources.tables.shared_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicstats.operators import arrivals, cleaning, models, upload_audit, departments, derive, history, open_data, patients, profile, queues, repair, reports, retention, return_visits, timeseries
from clinicstats.plans import cleaning_jobs, clinic_settlement as settlement, current_tables, exports, patient_master as master, report_suite, star_schema
from clinicstats.sources import csv_io, synth, uploads
from clinicstats.streaming import jobs as streams
from clinicstats.streaming.landing import replay, run_available, state_on_disk
from clinicstats.plans.storage import write_parquet
from clinicstats.sources.tables import cut_lineage, new_run_dir, read_table


def _registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registrations")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean current registrations, built from the whole feed."""
    return cleaning.clean_registrations(history.current_registrations(_registrations(spark, data_dir)))


# --- reports over the feed as given -------------------------------------------------


def by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration volume, mean fee and revenue per department, busiest first."""
    return reports.by_department(_registrations(spark, data_dir))


def by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration volume per hour of day, all dates pooled."""
    return reports.by_hour(_registrations(spark, data_dir))


def by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration volume per calendar month, oldest first."""
    return reports.by_month(_registrations(spark, data_dir))


def doctor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations and revenue per department and doctor pair, busiest first."""
    return reports.doctor_workload(_registrations(spark, data_dir))


def by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration volume per recorded gender value."""
    return reports.by_gender(_registrations(spark, data_dir))


def by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration volume per age band."""
    return reports.by_age_group(_registrations(spark, data_dir))


def first_visit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-visit flag value among all registrations."""
    return reports.first_visit_ratio(_registrations(spark, data_dir))


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of fee totals: revenue, mean, highest and lowest fee."""
    return reports.revenue_summary(_registrations(spark, data_dir))


def top_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest department and doctor pairs of the whole hospital."""
    return reports.top_doctors(_registrations(spark, data_dir), 10)


def by_hour_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume per hour with all 24 hours present, for charts."""
    return reports.by_hour_all_hours(_registrations(spark, data_dir))


def by_month_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume per month with every month between the first and last present."""
    return reports.by_month_all_months(_registrations(spark, data_dir))


# --- profile and derived columns ----------------------------------------------------


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of registration rows loaded."""
    return profile.row_count(_registrations(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of age and registration fee."""
    return profile.numeric_profile(_registrations(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the feed, in one pass."""
    return profile.null_counts(_registrations(spark, data_dir))


def preview_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five registrations by record_id and load time."""
    return profile.preview(_registrations(spark, data_dir), 5)


def with_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day of every registration row."""
    return derive.hour_of_registrations(_registrations(spark, data_dir))


def with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month label of every registration row."""
    return derive.month_of_registrations(_registrations(spark, data_dir))


def with_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band of every registration row."""
    return derive.age_group_of_registrations(_registrations(spark, data_dir))


# --- history, cleaning and validation -----------------------------------------------


def drop_exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without exact copies, written to shared storage."""
    out = new_run_dir(spark, "drop_exact_repeats")
    return cleaning_jobs.write_deduplicated(_registrations(spark, data_dir), out)


def current_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every record_id, written to shared storage."""
    out = new_run_dir(spark, "current_registrations")
    return cleaning_jobs.write_current(_registrations(spark, data_dir), out)


def clean_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, typed current registrations, written to shared storage."""
    out = new_run_dir(spark, "clean_registrations")
    return cleaning_jobs.write_clean(_registrations(spark, data_dir), out)


def registration_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each of the ten data-quality rules."""
    return cleaning.registration_quality_check(
        _registrations(spark, data_dir), read_table(spark, data_dir, "departments"), read_table(spark, data_dir, "doctors")
    )


def quarantine_invalid_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split current rows into a valid and a quarantine table; returns the quarantine rows."""
    out = new_run_dir(spark, "quarantine_invalid_registrations")
    return cleaning_jobs.split_quarantine(
        _registrations(spark, data_dir),
        read_table(spark, data_dir, "departments"),
        read_table(spark, data_dir, "doctors"),
        f"{out}/valid",
        f"{out}/quarantine",
    )


def time_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per registration-time text class."""
    return cleaning.time_text_audit(_registrations(spark, data_dir))


# --- departments and doctors --------------------------------------------------------


def doctor_rank_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each doctor's registrations, rank and share within the department."""
    return departments.doctor_rank_in_department(_clean(spark, data_dir))


def top_doctors_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest doctors of every department."""
    return departments.top_doctors_per_department(_clean(spark, data_dir), 3)


def doctor_monthly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations, revenue and distinct patients per doctor and month."""
    return departments.doctor_monthly_workload(_clean(spark, data_dir))


def department_doctor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations and revenue per doctor, per department and in total."""
    return departments.department_doctor_rollup(_clean(spark, data_dir))


def department_gender_visit_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations over every combination of department, gender and first-visit flag."""
    return departments.department_gender_visit_cube(_clean(spark, data_dir))


def age_gender_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations by age band across gender columns."""
    return departments.age_gender_crosstab(_clean(spark, data_dir))


def department_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median age and shares of children and seniors per department."""
    return departments.department_age_profile(_clean(spark, data_dir))


def fee_percentiles_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank fee percentiles per department."""
    return departments.fee_percentiles_by_department(_clean(spark, data_dir))


def approx_fee_quantiles_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fee quartiles and 90th percentile per department."""
    return departments.approx_fee_quantiles_by_department(_clean(spark, data_dir))


def fee_histogram_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fees per department in ten-yuan buckets."""
    return departments.fee_histogram_by_department(_clean(spark, data_dir))


def department_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog department with registrations, revenue and out-of-range fees."""
    return departments.department_catalog_report(_clean(spark, data_dir), read_table(spark, data_dir, "departments"))


def unrostered_doctor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department and doctor pairs that the roster does not have."""
    return departments.unrostered_doctor_pairs(_clean(spark, data_dir), read_table(spark, data_dir, "doctors"))


def department_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's revenue, rank and share of all revenue."""
    return departments.department_revenue_share(_clean(spark, data_dir))


def distinct_patients_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct identified patients per department."""
    return departments.distinct_patients_by_department(_clean(spark, data_dir))


def approx_distinct_patients_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct identified patients per department."""
    return departments.approx_distinct_patients_by_department(_clean(spark, data_dir))


def sample_registrations_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 1% Bernoulli sample of clean registrations, equal rate per department."""
    return departments.sample_by_department(_clean(spark, data_dir), 0.01, 42)


# --- patients -----------------------------------------------------------------------


def patient_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per identified patient."""
    return patients.patient_visit_summary(_clean(spark, data_dir))


def visits_per_patient_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per visit-count bucket."""
    return patients.visits_per_patient_histogram(patients.patient_visit_summary(_clean(spark, data_dir)))


def top_patients_by_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty identified patients with the most registrations."""
    return patients.top_patients_by_visits(patients.patient_visit_summary(_clean(spark, data_dir)))


def revisit_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, the share of visits followed by another within 30 days."""
    return patients.revisit_within_30_days(_clean(spark, data_dir))


def department_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of moves between departments on consecutive visits."""
    return patients.department_transitions(_clean(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's visits grouped into care episodes."""
    return patients.care_episodes(_clean(spark, data_dir))


def first_visit_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The desk's first-visit flag checked against patient history."""
    return patients.first_visit_flag_audit(_clean(spark, data_dir))


def patient_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients recorded with differing gender or name."""
    return patients.patient_attribute_conflicts(_clean(spark, data_dir))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids linked into probable-person clusters."""
    return patients.patient_identity_clusters(_clean(spark, data_dir))


# --- calendar and clock -------------------------------------------------------------


def daily_department_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations, revenue and distinct patients per day and department."""
    return timeseries.daily_department_volume(_clean(spark, data_dir))


def hour_department_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per department and hour of day, every hour filled."""
    return timeseries.hour_department_matrix(_clean(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average registrations per weekday and hour slot."""
    return timeseries.weekday_hour_profile(_clean(spark, data_dir))


def monthly_department_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly registrations per department with the change from the previous month."""
    return timeseries.monthly_department_trend(_clean(spark, data_dir))


def department_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest hour of day of each department."""
    return timeseries.department_peak_hour(_clean(spark, data_dir))


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten dates with the most registrations."""
    return timeseries.busiest_days(_clean(spark, data_dir))


def rolling_7day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily registrations with a trailing seven-day total."""
    return timeseries.rolling_7day_volume(_clean(spark, data_dir))


def cumulative_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month with its running total."""
    return timeseries.cumulative_monthly_revenue(_clean(spark, data_dir))


def daily_volume_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line trend of each department's daily registrations."""
    return timeseries.daily_volume_trend_fit(_clean(spark, data_dir))


# --- feed timeliness ----------------------------------------------------------------


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations that reached the store more than a day after they happened."""
    return arrivals.late_arrivals(_registrations(spark, data_dir))


def arrival_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile arrival delay per registration day."""
    return arrivals.arrival_lag_by_day(_registrations(spark, data_dir))


def load_monitor_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, repeats, corrections and unusable times per loading hour."""
    return arrivals.load_monitor_by_hour(_registrations(spark, data_dir))


# --- loading, export and the report suite -------------------------------------------


def registration_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed, build the eight reports and save seven as CSV folders; rows per folder."""
    out = new_run_dir(spark, "registration_report_suite")
    return report_suite.run_reports(_registrations(spark, data_dir), out)["saved"]


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the department report as one spreadsheet-ready CSV file; returns its lines."""
    out = new_run_dir(spark, "export_report_csv")
    return exports.export_report_csv(reports.by_department(_registrations(spark, data_dir)), out, "by_department")


def load_registration_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded clinic CSV lines parsed into the registration schema."""
    return uploads.load_registration_uploads(read_table(spark, data_dir, "registration_uploads"))


def synthesize_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load-test table of the default size, saved as CSV and loaded back.

    The rows are synthetic: catalog departments, roster doctors, fees in the
    catalog ranges.
    """
    rows = synth.synthesize_registrations(
        spark, read_table(spark, data_dir, "departments"), read_table(spark, data_dir, "doctors")
    )
    out = new_run_dir(spark, "synthesize_registrations")
    folder = csv_io.write_table(rows, out, "registrations")
    return csv_io.read_registrations(spark, folder)


# --- the current table --------------------------------------------------------------


def merge_uploads_into_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current desk rows merged with parsed clinic uploads, written to shared storage."""
    merged = current_tables.merge_uploads_into_current(
        _registrations(spark, data_dir), read_table(spark, data_dir, "registration_uploads")
    )
    return write_parquet(merged, new_run_dir(spark, "merge_uploads_into_current"))


def partitioned_registrations_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows written as a month-partitioned table; rows and fees per partition written."""
    current = history.current_registrations(_registrations(spark, data_dir))
    return current_tables.write_by_month(current, new_run_dir(spark, "partitioned_registrations_write"))


def deidentified_registrations_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows without names and with pseudonymous patient ids, written to shared storage."""
    current = history.current_registrations(_registrations(spark, data_dir))
    key = current_tables.session_pseudonym_key(spark)
    out = new_run_dir(spark, "deidentified_registrations_export")
    return write_parquet(current_tables.deidentify(current, key), out)


def incremental_current_registrations(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The current table built by merging the feed one load day at a time.

    With the ``output_dir`` of an earlier run, only days of which it has not merged all rows are merged.
    """
    out = output_dir or new_run_dir(spark, "incremental_current_registrations")
    return current_tables.incremental_current(spark, _registrations(spark, data_dir), f"{out}/table")


# --- streaming ----------------------------------------------------------------------
# Each streaming job replays the stored table into a landing folder in arrival
# order, one monthly slice at a time, restarting the query from its checkpoint
# after every slice; it returns the final result.


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly volume kept current while registrations land."""
    work = new_run_dir(spark, "stream_hourly_volume")
    out = f"{work}/output"
    replay(
        spark,
        _registrations(spark, data_dir),
        "loaded_at",
        work,
        lambda landing: run_available(streams.start_hourly_volume(spark, landing, f"{work}/checkpoint", out)),
    )
    return spark.read.parquet(out)


def stream_approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running estimate of distinct patients per department."""
    work = new_run_dir(spark, "stream_approx_distinct_patients")
    out = f"{work}/output"
    replay(
        spark,
        _registrations(spark, data_dir),
        "loaded_at",
        work,
        lambda landing: run_available(
            streams.start_approx_distinct_patients(spark, landing, f"{work}/checkpoint", out)
        ),
    )
    return spark.read.parquet(out)


def stream_current_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current table upserted from the streaming feed."""
    work = new_run_dir(spark, "stream_current_registrations")
    target = f"{work}/target"
    replay(
        spark,
        _registrations(spark, data_dir),
        "loaded_at",
        work,
        lambda landing: run_available(
            streams.start_current_registrations(spark, landing, f"{work}/checkpoint", target)
        ),
    )
    return streams.read_target(spark, target)


def stream_first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-only feed of each registration's first arrival."""
    work = new_run_dir(spark, "stream_first_arrivals")
    out = f"{work}/output"
    with state_on_disk(spark):
        replay(
            spark,
            _registrations(spark, data_dir),
            "loaded_at",
            work,
            lambda landing: run_available(streams.start_first_arrivals(spark, landing, f"{work}/checkpoint", out)),
        )
    return spark.read.parquet(out).drop("batch_id")


def stream_daily_department_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and department counts that close 48 hours after the day; late rows set aside."""
    work = new_run_dir(spark, "stream_daily_department_counts")
    changelog = f"{work}/counts"

    def run_once(landing: str) -> None:
        run_available(streams.start_late_rows(spark, landing, f"{work}/checkpoint-late", f"{work}/late"))
        run_available(streams.start_daily_department_counts(spark, landing, f"{work}/checkpoint", changelog))

    replay(spark, _registrations(spark, data_dir), "loaded_at", work, run_once)
    return streams.daily_counts_result(spark, changelog)


def stream_load_registration_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing table of parsed upload lines, filled as files arrive."""
    work = new_run_dir(spark, "stream_load_registration_uploads")
    out = f"{work}/output"
    replay(
        spark,
        read_table(spark, data_dir, "registration_uploads"),
        "received_at",
        work,
        lambda landing: run_available(streams.start_upload_landing(spark, landing, f"{work}/checkpoint", out)),
    )
    return spark.read.parquet(out)


# --- forecasts, anomalies and segments ----------------------------------------------


def forecast_department_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily registrations per department for the next four weeks, with a 95% band."""
    return models.forecast_daily_volume(_clean(spark, data_dir), 28)


def forecast_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per department and hour for each day of next week."""
    return models.forecast_hourly_load(_clean(spark, data_dir), 8, 7)


def fee_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each registration's fee is among its peers."""
    return models.fee_anomaly_scores(_clean(spark, data_dir), read_table(spark, data_dir, "departments"))


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural segments of identified patients."""
    return models.patient_segments(_clean(spark, data_dir), 5, 7)


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded clinic file: blank, short and long rows, unparsable cells, re-uploaded lines."""
    return upload_audit.upload_quality_report(read_table(spark, data_dir, "registration_uploads"))


def department_weekday_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's weekday profile against the hospital's."""
    return timeseries.department_weekday_mix(_clean(spark, data_dir))


def doctor_new_patient_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per doctor, the share of visits that were the patient's first visit by history."""
    return patients.doctor_new_patient_share(_clean(spark, data_dir))


def fee_corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected versions per registration month and department, and the fee changes they made."""
    return history.fee_corrections_audit(_registrations(spark, data_dir))


# --- versions, restatements and linked tables ---------------------------------------


def registration_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each registration with its validity period, written to shared storage."""
    return write_parquet(history.version_history(_registrations(spark, data_dir)), new_run_dir(spark, "registration_version_history"))


def month_end_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's registrations and revenue moved after the month's end."""
    return history.month_end_restatement(_registrations(spark, data_dir))


def registration_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table of registrations with date, department, doctor and patient tables, written to shared storage."""
    clean = cut_lineage(_clean(spark, data_dir), "clean")
    return star_schema.write_star_schema(
        clean, read_table(spark, data_dir, "departments"), read_table(spark, data_dir, "doctors"), new_run_dir(spark, "registration_star_schema")
    )


def clinic_files_to_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The clinics' uploads stored as CSV files, loaded and reported; the lines of the saved reports."""
    out = output_dir or new_run_dir(spark, "clinic_files_to_reports")
    return report_suite.clinic_files_to_reports(read_table(spark, data_dir, "registration_uploads"), out)


def patient_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the patients first seen in each month, how many come in each later month."""
    return retention.patient_cohort_retention(_clean(spark, data_dir))


def predict_return_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each visit is to be followed by another within 30 days."""
    return return_visits.return_probabilities(_clean(spark, data_dir))


# --- waits, publication, master data and settlement ---------------------------------


def doctor_queue_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated waits per doctor and day, with five minutes for each patient."""
    return queues.doctor_queue_waits(_clean(spark, data_dir), 5)


def open_data_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts for open data with ten patients or more in each group, written to shared storage."""
    return write_parquet(open_data.open_data_counts(_clean(spark, data_dir), 10), new_run_dir(spark, "open_data_counts"))


def repair_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current registrations with gaps filled from other records, written to shared storage."""
    repaired = repair.repair_registrations(_clean(spark, data_dir), read_table(spark, data_dir, "doctors"))
    return write_parquet(repaired, new_run_dir(spark, "repair_registrations"))


def patient_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per identified patient of desks and clinics, written to shared storage."""
    patients_now = master.patient_master(_registrations(spark, data_dir), read_table(spark, data_dir, "registration_uploads"))
    return write_parquet(patients_now, new_run_dir(spark, "patient_master"))


def clinic_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations and fees that each clinic uploaded per month, each registration once."""
    return settlement.clinic_settlement(read_table(spark, data_dir, "registration_uploads"))
