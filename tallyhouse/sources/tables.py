"""Read input tables stored at ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MAX_BYTES_PER_BATCH = 256 * 1024**3
# By default, Spark silently ignores files over a week older than the latest one, which can drop backfills.
MAX_FILE_AGE = "1000000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table's current contents."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a stream of existing and newly added files, regardless of file age."""
    schema = read_table(spark, data_dir, name).schema
    # The streaming file source accepts a single file only if its path is a glob pattern.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge=MAX_FILE_AGE
    )
    return reader.parquet(path_glob)
