"""Jobs that sync products to a catalog, a search index and an Avro topic, and predict missing categories."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    unix_millis,
    when,
)

from stallflow import topic_names
from stallflow.models import product_categories
from stallflow.operators.topic_logs import filter_topics, apply_cluster_alias
from stallflow.schemas import PRODUCT_AVRO_SCHEMAS
from stallflow.sources.scratch import scratch_scope
from stallflow.sources.tables import read_table, read_table_stream
from stallflow.sources.topics import get_header
from stallflow.sources.workspace import Workspace
from stallflow.streaming.avro_topics import AvroConsumer, AvroPublisher, SchemaDocuments
from stallflow.streaming.stores import ProductCatalog, SearchIndex

__all__ = [
    "catalog_upsert",
    "product_avro_topic",
    "product_category_model",
    "search_index_stream",
]


def catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Upsert product events into the catalog in batches and return the latest version of each product."""
    job = ProductCatalog(workspace or Workspace.scratch(spark))
    return (
        job.catch_up(read_table(spark, data_dir, "product_events"), num_batches)
        .entries.read()
        .drop("ts")
    )


def search_index_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Sync the document store with the mirrored clean-product topic and return its documents."""
    log = filter_topics(
        read_table_stream(spark, data_dir, "topic_records"), topic_names.CLEAN_PRODUCTS
    )
    job = SearchIndex(workspace or Workspace.scratch(spark))
    return (
        job.run(apply_cluster_alias(log, topic_names.SOURCE_ALIAS))
        .documents.read()
        .drop("record_key", "headers")
    )


def product_avro_topic(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    schemas: SchemaDocuments = PRODUCT_AVRO_SCHEMAS,
    effective_from: Mapping[int, datetime] = {3: datetime(2024, 12, 31, tzinfo=UTC)},
    topic: str = topic_names.AVRO_PRODUCTS,
) -> DataFrame:
    """Publish products as Avro using the schema in effect at event time, then read them back with the latest schema.

    Returns each event's encoded frame and main decoded fields or, for a quarantined event, the field that was rejected.
    """
    workspace = workspace or Workspace.scratch(spark)
    schema_id_cases = (
        when(col("ts") >= start, schema_id)
        for schema_id, start in sorted(effective_from.items(), reverse=True)
    )
    publisher = AvroPublisher(
        workspace,
        topic,
        schemas,
        "product_id",
        coalesce(*schema_id_cases, lit(min(schemas))),
    )
    publisher.run(
        read_table_stream(spark, data_dir, "product_events").withColumn(
            "received_at", unix_millis("ts")
        )
    )
    consumer = AvroConsumer(workspace, topic, schemas, schemas[max(schemas)]).run(
        workspace.topics.stream(topic)
    )
    decoded = consumer.records.read().select(
        *(
            get_header("seq", "bigint"),
            "schema_id",
            lower(F.hex("record_value")).alias("frame_hex"),
        ),
        *("record.name", "record.category", "record.price.amount", "record.tags"),
        *(col("record.images.url").alias("image_urls"), "record.received_at"),
    )
    return (
        publisher.quarantine.read()
        .drop("event")
        .unionByName(decoded, allowMissingColumns=True)
    )


@scratch_scope()
def product_category_model(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    learn_before: datetime = datetime(2025, 1, 4, tzinfo=UTC),
) -> DataFrame:
    """Train a text classifier on products before ``learn_before`` and predict categories for later or unlabeled ones."""
    workspace = workspace or Workspace.scratch(spark)
    examples = product_categories.build_examples(
        read_table(spark, data_dir, "product_events")
    )
    is_training = (col("ts") < learn_before) & isnotnull("label")
    model = product_categories.CategoryModel.fit(examples.filter(is_training)).save(
        workspace, "category_model"
    )
    predictions = workspace.save(
        "category_predictions", model.predict(examples.filter(~is_training))
    )
    workspace.save(
        "category_model_test", product_categories.compute_accuracy(predictions)
    )
    return predictions
