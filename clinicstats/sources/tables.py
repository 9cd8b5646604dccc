"""Reading the stored tables and locating shared working storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The ten columns of a registration record, in file order.
RECORD_COLUMNS = (
    "record_id",
    "patient_id",
    "patient_name",
    "gender",
    "age",
    "department",
    "doctor",
    "registration_fee",
    "is_first_visit",
    "registration_time",
)
# The stored feed adds the landing time.
REGISTRATION_COLUMNS = RECORD_COLUMNS + ("loaded_at",)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("patient_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("department", T.StringType()),
        T.StructField("doctor", T.StringType()),
        T.StructField("registration_fee", T.DecimalType(12, 2)),
        T.StructField("is_first_visit", T.StringType()),
        T.StructField("registration_time", T.StringType()),
    ]
)
REGISTRATION_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampNTZType())])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """Shared storage for tables a job writes and for lineage cuts.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  In local
    mode the session's warehouse folder stands in when none is set; on a cluster
    that folder may lie on one machine, so a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under shared storage for one run of ``job``."""
    return f"{shared_dir(spark)}/clinicstats/{job}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes a query's shuffle files as soon as the query ends.

    Otherwise they stay until the driver collects its garbage, and the shuffles of a
    long job pile up on the executors' disks.  For queries whose result is stored, not
    for those that hand rows over bit by bit.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under shared storage and return it read back.

    The same role as ``checkpoint()`` -- later steps restart from stored
    files, not from the lineage, so a lost executor costs a re-read -- but
    the plan runs once and the data is stored columnar and compressed.
    The folder is new for every call and lies in the session's checkpoint
    storage.
    """
    path = new_run_dir(df.sparkSession, f"stage-{label}")
    with shuffles_released(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
