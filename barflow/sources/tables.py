"""Read landed Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir``: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files: int = 1) -> DataFrame:
    """Read one landed table as a file stream with its declared schema.

    The path is given as a glob matching ``<name>.parquet``, so the table may
    be one file or a folder that keeps receiving files; each trigger takes at
    most ``max_files`` new files.
    """
    pattern = table_path(base_dir, name)[:-1] + "[t]"
    return spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", max_files).parquet(pattern)
