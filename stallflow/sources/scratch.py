"""Intermediate tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stallflow.session import is_local_master
from stallflow.sources.folder import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a new, unique path in the shared checkpoint directory."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_master(spark.sparkContext.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = _local_scratch_root()
    return Folder(spark, root) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, to truncate its lineage and give the optimizer its actual size."""
    folder = new_scratch_folder(df.sparkSession, "table")
    if (scope := _scratch_scope.get()) is not None:
        scope.enter_context(folder.temporary())
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote within the block."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


@cache
def _local_scratch_root() -> str:
    root = tempfile.mkdtemp(prefix="stallflow-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root
