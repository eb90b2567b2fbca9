"""A landing folder read as a stream of rows tagged with their file, entity and run.

Every landing file is a headered CSV. The stream reads all of them under one
positional text schema as wide as the widest entity; each row keeps its file
URI, and the file name says which entity the row belongs to. The run number
comes from the file's path (``run=<n>`` by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlake.session import pin_utc
from orderlake.sources.csv_load import CSV_OPTIONS
from orderlake.sources.extracts import parse_fields
from orderlake.sources.schemas import ENTITIES

WIDTH = max(len(schema.fields) for schema, _, _ in ENTITIES.values())
TEXT_SCHEMA = StructType([StructField(f"_c{i}", StringType(), True) for i in range(WIDTH)])
RUN_PATTERN = r"run=([0-9]+)"


def landing_stream(
    spark: SparkSession,
    landing_dir: str,
    file_glob: str = "*.csv",
    run_pattern: str = RUN_PATTERN,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of every landing file below ``landing_dir``, as text, with lineage columns."""
    pin_utc(spark)
    reader = (
        spark.readStream.options(**CSV_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
        .schema(TEXT_SCHEMA)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _with_lineage(reader.csv(landing_dir), run_pattern)


def _with_lineage(rows: DataFrame, run_pattern: str) -> DataFrame:
    path = F.col("_metadata.file_path")
    run = F.regexp_extract(path, run_pattern, 1)
    return rows.select(
        *TEXT_SCHEMA.fieldNames(),
        path.alias("source_file"),
        F.col("_metadata.file_name").alias("file_name"),
        F.when(run != "", run.cast("bigint")).alias("run_no"),
    )


def empty_landing_file(
    spark: SparkSession, landing_dir: str, file_name: str, run_no: int, run_pattern: str = RUN_PATTERN
) -> DataFrame | None:
    """The (empty) rows of a run's landing file if it has landed without data lines, else None.

    The file is found by listing names; its content is read up to the first row.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", file_name)
    run = F.regexp_extract("path", run_pattern, 1)
    landed = [r.path for r in files.load(landing_dir).where(run == str(run_no)).select("path").collect()]
    if not landed:
        return None
    rows = _with_lineage(spark.read.options(**CSV_OPTIONS).schema(TEXT_SCHEMA).csv(landed), run_pattern)
    return rows if rows.isEmpty() else None


def entity_rows(rows: DataFrame, raw_table: str, parse: bool = True) -> DataFrame:
    """The rows of one entity's files under its declared field names (parsed by default)."""
    schema, file_name, _ = ENTITIES[raw_table]
    text = rows.where(F.col("file_name") == file_name).select(
        *[F.col(f"_c{i}").alias(f.name) for i, f in enumerate(schema.fields)],
        "run_no",
        "source_file",
    )
    return parse_fields(text, raw_table) if parse else text
