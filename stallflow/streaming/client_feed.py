"""Publishers for the category changelog and search feed topics, and the end-to-end pipeline from shop files."""

import re
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from stallflow import topic_names
from stallflow.functions import json_values as J
from stallflow.functions.columns import collect_single_row
from stallflow.functions.times import add_seconds, step_start
from stallflow.operators.categories import NAME_SEPARATOR
from stallflow.operators.decoding import with_json
from stallflow.operators.ordered import join_as_of, top_n_per_key, greatest, total
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import lookup
from stallflow.sources.scratch import materialize
from stallflow.sources.stored import AppendTable, MergeTable
from stallflow.sources.tables import TableLoader
from stallflow.sources.topics import get_header, with_json_fields, to_producer_records
from stallflow.sources.workspace import Workspace
from stallflow.streaming.files import ShopPublisher
from stallflow.streaming.job import StreamJob
from stallflow.streaming.moderation import RawProductFilter
from stallflow.streaming.routing import TopicMirror
from stallflow.streaming.search import SearchIngestion

RETENTION = timedelta(days=7)

_CHANGE_SCHEMA = "category string, revision bigint, file_path string, added array<struct<item_no: int, name: string>>"
_CATEGORY_DELTA_SCHEMA = """
    category string, ts timestamp, revision bigint, rows bigint, length bigint,
    newest struct<ts: timestamp, file_path: string, item_no: int, name: string>"""
_FEED_RECORD_SCHEMA = """
    client_id string, search_term string, matched_category string, total_products bigint, newest_product string,
    csv_length bigint, table_revision bigint"""


class CategoryChangelogPublisher(StreamJob):
    """Publishes the table of product names per category as a changelog keyed by category.

    Each record holds the table ``revision`` and the products one shop file ``added`` to one category, so record size
    doesn't grow with the category. Products are ordered by timestamp, file and position in the file. The topic must not
    be compacted.
    """

    def __init__(self, workspace: Workspace, topic: str = topic_names.CATEGORY_TABLE):
        super().__init__(workspace, "category_topic")
        self.topic = topic
        self._gains = AppendTable(self.tables / "gains", _CATEGORY_DELTA_SCHEMA)
        self._hourly_gains = MergeTable(
            self.tables / "hourly_gains", _CATEGORY_DELTA_SCHEMA, _summed
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        fields = J.extract_typed_members("json", "category string, name string")
        products = with_json(stream).select(
            "ts", get_header("file_path"), get_header("item_no", "int"), *fields
        )
        return products.dropna(subset=["ts", "category"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = materialize(
            batch.groupBy(
                "category", "ts", "file_path", lit(batch_id).alias("revision")
            ).agg(
                sort_array(collect_list(struct("item_no", "name"))).alias("added"),
                count("*").alias("rows"),
                F.sum(length("name") + len(NAME_SEPARATOR)).alias("length"),
                F.max(
                    when(
                        isnotnull("name"), struct("ts", "file_path", "item_no", "name")
                    )
                ).alias("newest"),
            )
        )
        value = J.to_json_record(*J.struct_type(_CHANGE_SCHEMA).names)
        self.publish(
            to_producer_records(changes, self.topic, "category", value, order=None),
            batch_id,
        )
        self._gains.append(changes, batch_id)
        self._hourly_gains.upsert(
            _summed(changes.withColumn("ts", step_start("ts", 3600))), batch_id
        )

    def entries(self) -> DataFrame:
        """Read the changelog topic and return one row per product."""
        changes = with_json_fields(
            self.workspace.topics.read(self.topic), _CHANGE_SCHEMA
        )
        return changes.select(
            "category", "revision", "ts", "file_path", inline("added")
        )

    def gains_for(self, searches: DataFrame) -> DataFrame:
        """Return the published category deltas up to the latest of ``searches``.

        Deltas before the hour of the earliest search are rolled up into one row per category.
        """
        revision = self._hourly_gains.next_batch() - 1
        time_range = collect_single_row(
            searches.agg(F.min(step_start("ts", 3600)), F.max("ts"))
        )
        start_hour, end_ts = (lit(ts).cast("timestamp") for ts in time_range)
        prior_deltas = self._hourly_gains.read_unmerged(revision).filter(
            col("ts") < start_hour
        )
        baseline = materialize_if_large(
            _summed(prior_deltas.withColumn("ts", add_seconds(start_hour, -1)))
        )
        return baseline.unionByName(
            self._gains.read(revision).filter(col("ts").between(start_hour, end_ts))
        )


class FeedPublisher(StreamJob):
    """Publishes a point-in-time summary of the matching category for each search, to a topic keyed by client.

    Feed records don't embed the product list. Their timestamp and ``table_revision`` identify the exact snapshot, even
    if older products arrive late.
    """

    def __init__(
        self,
        workspace: Workspace,
        table: CategoryChangelogPublisher,
        topic: str = topic_names.SEARCH_FEED,
    ):
        super().__init__(workspace, "feed_topic")
        self.table = table
        self.topic = topic

    def prepare(self, stream: DataFrame) -> DataFrame:
        searches = with_json_fields(stream, "id_client string, word_search string")
        fields = col("id_client").alias("client_id"), col("word_search").alias(
            "search_term"
        )
        return searches.select(get_header("seq", "bigint"), "ts", *fields).dropna()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        searches, time_range = _materialize_with_time_range(batch)
        # Deltas with the same timestamp can be summed in any order, so any well-distributed value works as their seq.
        deltas = self.table.gains_for(time_range).withColumn("seq", xxhash64("newest"))
        aggregates = {
            "seen": total("rows"),
            "characters": total("length"),
            "last": greatest("newest"),
        }
        deltas_by_term = deltas.withColumnRenamed("category", "search_term")
        joined = join_as_of(
            searches,
            deltas_by_term,
            ["search_term"],
            table_revision=greatest("revision"),
            **aggregates,
        )
        has_match = col("seen") > 0
        results = joined.withColumns(
            {
                "matched_category": when(has_match, col("search_term")),
                "total_products": when(has_match, col("seen")),
                "newest_product": col("last.name"),
                "csv_length": when(
                    has_match,
                    F.greatest(col("characters") - len(NAME_SEPARATOR), lit(0)),
                ),
            }
        )
        value = J.to_json_record(*J.struct_type(_FEED_RECORD_SCHEMA).names)
        self.publish(
            to_producer_records(
                results, self.topic, "client_id", value, headers=["seq"]
            ),
            batch_id,
        )

    def serve(
        self,
        now: datetime,
        retention: timedelta = RETENTION,
        limit: int = 10,
        client_id: str | None = None,
    ) -> DataFrame:
        """Return the first ``limit`` unexpired feed records of one client or of each, with their ``position``.

        Only the returned records are decoded.
        """
        log = self.workspace.topics.read(self.topic).filter(
            col("ts") >= now - retention
        )
        client_log = (
            log
            if client_id is None
            else log.filter(col("record_key") == client_id.encode())
        )
        records = client_log.select(
            "record_key", "record_value", "ts", get_header("seq", "bigint")
        )
        top_records = with_json_fields(
            top_n_per_key(records, ["record_key"], ["ts", "seq"], limit),
            _FEED_RECORD_SCHEMA,
        )
        client_column, *result_columns = J.struct_type(_FEED_RECORD_SCHEMA).names
        return top_records.select(
            client_column, col("rank").alias("position"), "seq", *result_columns, "ts"
        )

    def products_seen(self, feed_records: DataFrame) -> DataFrame:
        """Expand the output of :meth:`serve` into the products visible to each search, identified by its ``seq``."""
        searches = feed_records.selectExpr(
            "matched_category AS category", "seq", "ts AS searched_at", "table_revision"
        )
        joined = lookup(
            self.table.entries(),
            searches,
            ["category"],
            ["file_path", "item_no"],
            "inner",
        )
        visible_products = joined.filter(
            "ts <= searched_at AND revision <= table_revision"
        )
        return visible_products.select("seq", "ts", "file_path", "item_no", "name")


def run_shop_feed_pipeline(
    workspace: Workspace,
    folder: str,
    word_updates: TableLoader,
    requests: DataFrame,
    now: datetime | None = None,
) -> FeedPublisher:
    """Run a drop folder and a stream of search requests through moderation and mirroring into the feed topic.

    Each stage checkpoints its position in its input topic, so the pipeline can be restarted after stopping at any point.
    Rejected input is reported by ``ShopPublisher``, ``RawProductFilter`` and ``SearchIngestion``.
    """
    topics = workspace.topics
    mirrored_topics = (topic_names.CLEAN_PRODUCTS, topic_names.SEARCHES)
    ShopPublisher(workspace, folder, now=now).publish_folder()
    RawProductFilter(workspace, word_updates).run(
        topics.stream(topic_names.RAW_PRODUCTS)
    )
    SearchIngestion(workspace).run(requests)
    mirror = TopicMirror(workspace, list(map(re.escape, mirrored_topics))).run(
        topics.stream(*mirrored_topics)
    )
    products, searches = (
        topics.stream(f"{mirror.alias}.{topic}") for topic in mirrored_topics
    )
    return FeedPublisher(
        workspace, CategoryChangelogPublisher(workspace).run(products)
    ).run(searches)


def _materialize_with_time_range(searches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized searches and a two-row DataFrame of their min and max ``ts``, observed in the same pass."""
    observation = Observation()
    ts_micros = unix_micros("ts")
    materialized = materialize(
        searches.observe(
            observation, F.min(ts_micros).alias("first"), F.max(ts_micros).alias("last")
        )
    )
    bounds = array(
        *(
            timestamp_micros(lit(bound).cast("bigint"))
            for bound in observation.get.values()
        )
    )
    return materialized, searches.sparkSession.range(1, numPartitions=1).select(
        explode(bounds).alias("ts")
    )


def _summed(gains: DataFrame) -> DataFrame:
    return gains.groupBy("category", "ts").agg(
        *(F.max(name).alias(name) for name in ("revision", "newest")),
        *(F.sum(name).alias(name) for name in ("rows", "length")),
    )
