"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or a folder of Parquet files."""

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallflow.operators.sizing import input_bytes
from stallflow.schemas import TABLE_SCHEMAS
from stallflow.session import apply_session_defaults
from stallflow.sources.folder import Folder

# Loads a table's current contents. A DataFrame's file listing is fixed at creation, so long-running jobs take a loader.
TableLoader = Callable[[], DataFrame]

BATCH_BYTES_PER_CORE = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Tables from other databases keep their stored schema."""
    apply_session_defaults(spark)
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def make_table_loader(spark: SparkSession, data_dir: str, name: str) -> TableLoader:
    return partial(read_table, spark, data_dir, name)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a file stream. Each micro-batch is at most ``batch_bytes``, or a single larger file."""
    apply_session_defaults(spark)
    Folder(spark, f"{data_dir}/{name}.parquet").require()
    # The file source requires a folder or a glob. The braces make the path a glob, which also matches a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**file_stream_options(spark, batch_bytes))
        .parquet(pattern)
    )


def compute_input_fingerprint(*inputs: DataFrame) -> str:
    """Return a short hash of the input files' paths and total size, for use as a batch job's commit ID."""
    files = sorted({path for df in inputs for path in df.inputFiles()})
    return hashlib.sha256(
        repr((files, sum(map(input_bytes, inputs)))).encode()
    ).hexdigest()[:16]


def file_stream_options(
    spark: SparkSession, batch_bytes: int | None = None
) -> dict[str, str]:
    """Return options that limit the micro-batch size, by default based on cluster size, and accept files of any age."""
    return {
        "maxBytesPerTrigger": str(
            batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        ),
        "maxFileAge": "36500d",
    }
