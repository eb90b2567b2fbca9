"""Session helpers: the time zone the data is defined in and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = "UTC"

#: Ids are mostly random hexadecimal digits, which Zstandard stores in half the space and Snappy not at all.
PARQUET_OPTIONS = {"compression": "zstd"}


def pin_utc(spark: SparkSession) -> SparkSession:
    """All extract times are UTC wall-clock text; parse and bucket them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables and lineage cuts live there so that every executor can read
    them after a task is retried elsewhere. A local session without the setting
    gets a fresh folder of its own; a cluster session without it is refused,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for stored tables"
            )
        root = tempfile.mkdtemp(prefix="orderlake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint root, unique to one call."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/orderlake/{purpose}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written under the checkpoint root and read back.

    For rows that are used several times, and for the small side of a join whose other
    side has hot keys: Spark splits a skewed join only if neither side is still being
    aggregated in the same plan.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows"
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def files_state(spark: SparkSession, data_dir: str) -> int:
    """A number that changes when a file below ``data_dir`` is added, removed or rewritten.

    Only names, sizes and modification times are read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir)
    marks = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("mark"))
    return int(marks.agg(F.coalesce(F.sum("mark"), F.lit(0))).first()[0])
