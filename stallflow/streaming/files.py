"""Jobs that ingest files from drop folders and publish them to topics."""

import math
import time
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    current_timestamp,
    greatest,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import IntegralType, StructField

from stallflow import topic_names
from stallflow.functions.json_values import to_json_record, struct_type
from stallflow.functions.times import time_or_now
from stallflow.operators import shop_files
from stallflow.sources.bucketed import BucketedTable
from stallflow.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    INVALID_UTF8_COLUMN,
    parse_csv_records,
    compute_record_ranges,
)
from stallflow.sources.drop_folder import FILE_LISTING_SCHEMA, DropFolder
from stallflow.sources.folder import Folder
from stallflow.sources.scratch import materialize, scratch_scope
from stallflow.sources.stored import AppendTable
from stallflow.sources.tables import BATCH_BYTES_PER_CORE, TableLoader
from stallflow.sources.topics import to_producer_records
from stallflow.sources.workspace import Workspace
from stallflow.streaming.job import StreamJob, cached
from stallflow.streaming.moderation import RawProductFilter
from stallflow.streaming.stores import SearchIndex

SCAN_INTERVAL_SECONDS = 30
ARCHIVE_FOLDER = "processed"

# Each file counts as at least this many bytes when sizing batches, which also bounds the number of files per batch.
_MIN_FILE_BYTES = 64 << 10

_MANIFEST_SCHEMA = """
    original_file string, archived_as string, records_published bigint, topic string, format string,
    processed_at timestamp"""
_FILE_STATUS_SCHEMA = "scan_no int, file_path string, file_name string, status string, records_published bigint"


class DropFolderJob(StreamJob):
    """Base class for streaming jobs that process the files in a drop folder.

    Each scan persists its file listing in partitions covering about ``batch_bytes`` of input, and each partition becomes
    one micro-batch. An interrupted job finishes exactly those micro-batches before it scans again.
    """

    batch_bytes: int | None = None

    def __init__(self, workspace: Workspace, name: str, folder: str, extension: str):
        super().__init__(workspace, name)
        self.drop = DropFolder(Folder(workspace.spark, folder), extension)
        self.scans = AppendTable(
            self.tables / "scans", f"scan_no int, {FILE_LISTING_SCHEMA}"
        )

    def due(self, listing: DataFrame) -> DataFrame:
        """Return the listed files that this scan should process."""
        return listing

    def watch(
        self, every_seconds: int | None = SCAN_INTERVAL_SECONDS, retries: int = 3
    ) -> Self:
        """Poll the folder and process its files. If ``every_seconds`` is None, stop after one scan."""
        if self.scans.batches():
            self._catch_up(retries)
        while True:
            self._scan()
            self._catch_up(retries)
            if every_seconds is None:
                return self
            time.sleep(every_seconds)

    @scratch_scope()
    def _scan(self) -> None:
        files = materialize(self.due(self.drop.listing()))
        scan_no = len(self.scans.batches()) + 1
        (total_bytes,) = files.agg(
            F.sum(greatest("size", lit(_MIN_FILE_BYTES)))
        ).first()
        target_bytes = (
            self.batch_bytes
            or BATCH_BYTES_PER_CORE
            * self.workspace.spark.sparkContext.defaultParallelism
        )
        partitioned_files = files.repartition(
            math.ceil((total_bytes or 1) / target_bytes), "file_name"
        )
        self.scans.append(
            partitioned_files.withColumn("scan_no", lit(scan_no)), scan_no
        )

    def _catch_up(self, retries: int) -> None:
        self.run(self.scans.stream(files_per_batch=1), retries=retries)


class ShopPublisher(DropFolderJob):
    """Repairs the products in the shops' drop folder and publishes each as a keyed JSON record.

    A file is added to the ``manifest`` and archived only after its records are committed. All other files stay in place
    and are reread on every scan, so a partially uploaded file is published once it is complete.
    ``outcomes`` records the status of each file in each scan.
    """

    def __init__(
        self,
        workspace: Workspace,
        folder: str,
        topic: str = topic_names.RAW_PRODUCTS,
        processed_suffix: str = shop_files.PROCESSED_SUFFIX,
        now: datetime | None = None,
    ):
        super().__init__(workspace, "shop_publisher", folder, shop_files.EXTENSION)
        self.topic = topic
        self.processed_suffix = processed_suffix
        self.now = now
        self.manifest = BucketedTable(
            self.tables / "manifest", _MANIFEST_SCHEMA, ["original_file"]
        )
        self.outcomes = AppendTable(self.tables / "outcomes", _FILE_STATUS_SCHEMA)

    def publish_folder(self) -> Self:
        """Publish the folder's current contents, including corrected files and reused file names."""
        return self.watch(every_seconds=None, retries=0)

    def invalid_files(self) -> DataFrame:
        """Return the files that the latest scan could not read, with the reason in ``status``."""
        latest_outcomes = (
            self.outcomes.read()
            .filter(col("scan_no") == len(self.scans.batches()))
            .select("file_name", "status")
        )
        return latest_outcomes.filter(
            col("status").isin(shop_files.INVALID, shop_files.TOO_LARGE)
        )

    def due(self, listing: DataFrame) -> DataFrame:
        return listing.filter(~col("file_name").contains(self.processed_suffix))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        items = shop_files.with_products(
            shop_files.audit(self.drop.read(batch), self.processed_suffix)
        ).select(
            *("scan_no", "file_path", "file_name", "modified_at", "status", "item_no"),
            shop_files.record_key().alias("key"),
            shop_files.build_repaired_json(self.now).alias("value"),
        )
        with cached(items):
            products = items.filter("item_no IS NOT NULL")
            id_columns = shop_files.PRODUCT_ID_COLUMNS
            records = to_producer_records(
                products,
                self.topic,
                "key",
                "value",
                order=None,
                ts="modified_at",
                headers=id_columns,
            )
            self.publish(records, batch_id)
            items_by_file = items.groupBy("scan_no", "file_path", "file_name", "status")
            outcomes = self.outcomes.append(
                items_by_file.agg(count("item_no").alias("records_published")), batch_id
            )
        entries = self.manifest.append(
            self._manifest_entries(outcomes, batch_id), batch_id
        )
        self.drop.archive(entries.select("original_file", "archived_as"))

    def _manifest_entries(self, outcomes: DataFrame, batch_id: int) -> DataFrame:
        """Build the manifest entries. Previously archived file names get a batch ID suffix so both files are kept."""
        published_files = outcomes.filter("records_published > 0").withColumnRenamed(
            "file_name", "original_file"
        )
        name_collisions = self.manifest.read(through=batch_id - 1, only=published_files)
        suffixes = name_collisions.select(
            "original_file", lit(f"_{batch_id}").alias("again")
        )
        stem = left(
            "original_file", length("original_file") - len(shop_files.EXTENSION)
        )
        archived_as = concat_ws(
            "",
            lit(f"{ARCHIVE_FOLDER}/"),
            stem,
            lit(self.processed_suffix),
            "again",
            lit(shop_files.EXTENSION),
        )
        return published_files.join(
            suffixes.distinct(), "original_file", "left"
        ).withColumns(
            {
                "archived_as": archived_as,
                "topic": lit(self.topic),
                "format": lit("JSON"),
                "processed_at": time_or_now(self.now),
            }
        )


def run_shop_index_pipeline(
    workspace: Workspace,
    folder: str,
    word_updates: TableLoader,
    now: datetime | None = None,
) -> SearchIndex:
    """Run the files in a drop folder through repair and moderation into the search index.

    Each stage checkpoints its position in its input topic, so the pipeline can be restarted after stopping at any point.
    """
    ShopPublisher(workspace, folder, now=now).publish_folder()
    RawProductFilter(workspace, word_updates).run(
        workspace.topics.stream(topic_names.RAW_PRODUCTS)
    )
    return SearchIndex(workspace).run(
        workspace.topics.stream(topic_names.CLEAN_PRODUCTS)
    )


class CsvPublisher(DropFolderJob):
    """Publishes each row of the CSV files in a folder as a JSON record. Each file is published only once.

    Records with invalid UTF-8, the wrong field count, a type mismatch or an empty ``NOT NULL`` field go to
    ``quarantine``. Large files are split across tasks. A file that changes while being read is deferred in full to the
    next scan, and empty files are skipped until they have content.
    """

    def __init__(self, workspace: Workspace, folder: str, schema: str, topic: str):
        super().__init__(workspace, f"csv_publisher_{topic}", folder, ".csv")
        self.schema = struct_type(schema)
        self.topic = topic
        self.quarantine = AppendTable(
            self.tables / "quarantine",
            "file_path string, record string, problem string",
        )
        self._published = AppendTable(
            self.tables / "published_files", "file_name string"
        )

    def due(self, listing: DataFrame) -> DataFrame:
        return listing.filter("size > 0").join(
            self._published.read(), "file_name", "left_anti"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            self.drop.read_ranges(compute_record_ranges(self.drop, batch))
        ) as splits:
            changed_files = materialize(
                splits.filter("content IS NULL").select("file_name")
            )
            self._publish_rows(
                splits.join(changed_files, "file_name", "left_anti"), batch_id
            )
            self._published.append(
                batch.join(changed_files, "file_name", "left_anti"), batch_id
            )

    def _publish_rows(self, splits: DataFrame, batch_id: int) -> None:
        rows = parse_csv_records(splits, self.schema.names)
        parse_error = when(col(INVALID_UTF8_COLUMN), "encoding").when(
            isnotnull(CORRUPT_RECORD_COLUMN), "field_count"
        )
        error = coalesce(parse_error, *map(_field_error, self.schema))
        value = to_json_record(
            *(_cast_field(field).alias(field.name) for field in self.schema)
        )
        csv_text = coalesce(CORRUPT_RECORD_COLUMN, to_csv(struct(*self.schema.names)))
        validated = rows.withColumn("problem", error).select(
            "file_path",
            when(isnull("problem"), value).otherwise(csv_text).alias("record"),
            "problem",
        )
        with cached(validated):
            records = to_producer_records(
                validated.filter("problem IS NULL"),
                self.topic,
                lit(None),
                "record",
                order=None,
                ts=current_timestamp(),
                headers=["file_path"],
            )
            self.publish(records, batch_id)
            self.quarantine.append(
                validated.filter("problem IS NOT NULL").hint("rebalance"), batch_id
            )


def _cast_field(field: StructField) -> Column:
    text = col(field.name)
    if isinstance(field.dataType, IntegralType):
        text = when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text)
    return text.try_cast(field.dataType)


def _field_error(field: StructField) -> Column:
    is_allowed_null = isnull(field.name) & lit(field.nullable)
    return when(isnull(_cast_field(field)) & ~is_allowed_null, f"bad_{field.name}")
