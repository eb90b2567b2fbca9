"""Bronze loads: landing CSV files read under the declared schemas, with lineage.

Fields bind by position (header names are ignored), extra trailing fields are
dropped and missing ones are NULL. The file is read as text under the declared
field names and the field rules then give each column its declared type, so a
malformed value becomes NULL and the row is kept. Files use RFC 4180 quoting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.session import pin_utc
from orderlake.sources.extracts import parse_fields
from orderlake.sources.schemas import ENTITIES, as_text

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def scan_csv_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headered CSV bound by position to the declared fields, every field as its text."""
    pin_utc(spark)
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("enforceSchema", "true")
        .schema(as_text(schema))
        .csv(path)
    )


def with_source_file(df: DataFrame) -> DataFrame:
    """Adds the URI of the file each row was read from; must follow the scan directly."""
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def with_ingestion_timestamp(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Adds one load time to every row: ``at``, or the query's current time."""
    ts = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("ingestion_timestamp", ts)


def bronze_load(spark: SparkSession, path: str, raw_table: str, at: dt.datetime | None = None) -> DataFrame:
    """Rows of one landing file of ``raw_table`` in the bronze table's columns."""
    schema = ENTITIES[raw_table][0]
    text = with_source_file(scan_csv_schema(spark, path, schema))
    typed = parse_fields(text, raw_table)
    return with_ingestion_timestamp(typed, at).select(
        *schema.fieldNames(), "ingestion_timestamp", "source_file"
    )


def bronze_table_of(raw_table: str) -> str:
    return ENTITIES[raw_table][2]


def landing_file_name(raw_table: str) -> str:
    return ENTITIES[raw_table][1]
