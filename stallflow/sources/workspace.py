"""The root folder for all job output and state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stallflow.session import apply_session_defaults
from stallflow.sources.folder import Folder
from stallflow.sources.scratch import new_scratch_folder
from stallflow.sources.stored import VersionedTable
from stallflow.sources.topics import ParquetTopics, TopicStore


class Workspace:
    """Stored tables, topics, the data lake and streaming checkpoints under one shared root.

    Checkpoints must stay consistent with their output tables, so only move or reset a workspace as a whole. Pass
    ``topics`` to publish to Kafka instead of to folders.
    """

    def __init__(
        self, spark: SparkSession, root: str, topics: TopicStore | None = None
    ):
        apply_session_defaults(spark)
        self.spark = spark
        self.root = Folder(spark, root)
        self.tables = self.root / "tables"
        self.lake = self.root / "lake"
        self.checkpoints = self.root / "checkpoints"
        self.topics = topics or ParquetTopics(self.root / "topics")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's checkpoint folder."""
        return cls(spark, new_scratch_folder(spark, "workspace").path)

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table ``name`` and return the stored data."""
        return VersionedTable(self.tables / name).replace(df, partition_by)

    def load(self, name: str) -> DataFrame:
        """Read the latest version of the table ``name``."""
        return VersionedTable(self.tables / name).read()
