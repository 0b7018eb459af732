"""Jobs for client sessions, identity resolution, segmentation and preference modelling."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp

from stallflow.functions.json_values import to_json_record
from stallflow.models import preferences
from stallflow.models.interactions import count_category_interactions
from stallflow.models.segments import Segmentation
from stallflow.operators import clients
from stallflow.plans.search import read_accepted_searches
from stallflow.sources.scratch import materialize
from stallflow.sources.tables import (
    compute_input_fingerprint,
    read_table,
    read_table_stream,
)
from stallflow.sources.topics import to_producer_records
from stallflow.sources.workspace import Workspace
from stallflow.streaming.search import ClientSessions

__all__ = [
    "client_identity_groups",
    "client_preference_model",
    "client_segments",
    "client_sessions_stream",
]


def client_sessions_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Update each client's session timestamps and request counters, and return the sessions with their total count."""
    job = ClientSessions(workspace or Workspace.scratch(spark))
    sessions = job.run(
        read_table_stream(spark, data_dir, "api_requests")
    ).sessions.read()
    return sessions.withColumn("active_sessions", sessions.agg(count("*")).scalar())


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group account and anonymous IDs that co-occur in requests, for a unified view of each client's activity."""
    return clients.resolve_identity_groups(read_table(spark, data_dir, "api_requests"))


def client_segments(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    num_segments: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Cluster clients by searched category, save the centroids, and return each client's segment assignment."""
    workspace = workspace or Workspace.scratch(spark)
    products = read_table(spark, data_dir, "product_events")
    interactions = count_category_interactions(
        read_accepted_searches(spark, data_dir), products
    )
    segmentation = Segmentation.fit(interactions, num_segments, seed=seed)
    workspace.save("segment_centres", segmentation.centres())
    return segmentation.assignments()


def client_preference_model(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    train_cutoff: datetime = datetime(2025, 1, 4, tzinfo=UTC),
    topic: str = "category-recommendations",
    seed: int = 0,
) -> DataFrame:
    """Train the preference model, evaluate it on later searches, and publish recommendations of unseen categories."""
    workspace = workspace or Workspace.scratch(spark)
    searches = read_accepted_searches(spark, data_dir)
    products = read_table(spark, data_dir, "product_events")
    is_before_cutoff = col("ts") < train_cutoff
    train_df = materialize(
        count_category_interactions(searches.filter(is_before_cutoff), products)
    )
    test_df = count_category_interactions(searches.filter(~is_before_cutoff), products)

    model = preferences.PreferenceModel.fit(train_df, seed=seed).save(
        workspace, "preference_model"
    )
    recommendations = workspace.save("category_recommendations", model.recommend())
    workspace.save(
        "preference_model_test",
        preferences.evaluate(recommendations, train_df, test_df),
    )
    value = to_json_record(*recommendations.columns)
    records = to_producer_records(
        recommendations, topic, "client_id", value, order=None, ts=current_timestamp()
    )
    workspace.topics.publish(
        records, f"preferences-{compute_input_fingerprint(recommendations)}"
    )
    return recommendations
