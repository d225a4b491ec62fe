"""Streaming sources over stored Parquet tables or landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def parquet_stream(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files as a stream with a declared schema.

    ``path`` is a landing folder (new files are picked up as they arrive) or a
    single stored table file, which is then read as a one-file stream, on any file system.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder, _, name = path.rstrip("/").rpartition("/")
    # a one-character class turns the name into a pattern matching only itself, as a single file needs
    return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
