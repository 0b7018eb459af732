"""Jobs that moderate products against the banned-word list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stallflow.operators import moderation
from stallflow.operators.ban_list import BanList
from stallflow.plans.word_lists import banned_words_current
from stallflow.schemas import CLEAN_PRODUCT_SCHEMA
from stallflow.sources.scratch import materialize
from stallflow.sources.tables import make_table_loader, read_table, read_table_stream
from stallflow.sources.topics import get_header, with_json_fields
from stallflow.sources.workspace import Workspace
from stallflow.streaming.moderation import ProductFilter

__all__ = [
    "banned_word_impact",
    "catalog_remoderation",
    "description_scan",
    "moderation_report",
    "moderation_stats_stream",
    "product_gate",
    "product_gate_stream",
    "product_mask",
    "store_moderation_daily",
    "tag_scan",
]

_SUMMARY_COLUMNS = (
    "product_id",
    "name",
    "category",
    "store_id",
    "tags",
    "original_description",
    "filtered_description",
)


def read_allowed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product events that pass the current ban list, unmodified."""
    return moderation.filter_allowed_products(
        *_read_products_and_ban_list(spark, data_dir)
    )


def description_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find banned words and phrases in each product's description using whole-word matching."""
    return moderation.scan_descriptions(*_read_products_and_ban_list(spark, data_dir))


def tag_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find banned words in each product's tags using exact or whole-word matching."""
    return moderation.scan_tags(*_read_products_and_ban_list(spark, data_dir))


def product_gate(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Filter all product events against the current ban list and save the clean products."""
    workspace = workspace or Workspace.scratch(spark)
    clean_df = workspace.save(
        "clean_products",
        moderation.to_clean_products(read_allowed_products(spark, data_dir)),
    )
    return clean_df.select("seq", "ts", *_SUMMARY_COLUMNS, "filter_timestamp")


def product_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask whole-word matches of banned words with asterisks in each product's description and tags."""
    masked_df = moderation.mask_banned_words(
        *_read_products_and_ban_list(spark, data_dir)
    )
    return masked_df.select(
        "seq", "filtered_description", "filtered_tags", "was_masked"
    )


def moderation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run moderation on every product and return per-field verdicts, the overall verdict and masked previews."""
    return moderation.dry_run(*_read_products_and_ban_list(spark, data_dir))


def banned_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products and stores each banned word affects, and the products rejected for that word alone."""
    return moderation.compute_word_impact(
        *_read_products_and_ban_list(spark, data_dir),
        banned_words_current(spark, data_dir)
    )


def store_moderation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes and the most frequent banned word per store and day, using the ban list as of event time."""
    return moderation.aggregate_daily_store_outcomes(
        _classify_at_event_time(spark, data_dir)
    )


def catalog_remoderation(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Reconcile the clean products with the current ban list, and return the products whose verdict changed."""
    workspace = workspace or Workspace.scratch(spark)
    classified_df = _classify_at_event_time(spark, data_dir)
    original_clean_df = workspace.save(
        "clean_products", moderation.to_clean_products(moderation.passed(classified_df))
    )
    current_ban_list = BanList.current(read_table(spark, data_dir, "word_updates"))
    changes = materialize(
        moderation.find_verdict_changes(classified_df, current_ban_list)
    )
    workspace.save(
        "clean_products", moderation.apply_verdict_changes(original_clean_df, changes)
    )
    return changes.select("seq", "product_id", "store_id", "change", "words")


def product_gate_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Stream products through the changing ban list to the clean-product topic, and return that topic's records."""
    workspace = workspace or Workspace.scratch(spark)
    job = ProductFilter(workspace, make_table_loader(spark, data_dir, "word_updates"))
    job.run(read_table_stream(spark, data_dir, "product_events"))
    published_df = with_json_fields(
        workspace.topics.read(job.topic), CLEAN_PRODUCT_SCHEMA
    )
    return published_df.select(
        get_header("seq", "bigint"),
        *_SUMMARY_COLUMNS,
        "has_profanity",
        "profanity_count",
        "filter_timestamp"
    )


def moderation_stats_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run the product filter and return its total, filtered, clean and error counts, plus the ban list size."""
    job = ProductFilter(
        workspace or Workspace.scratch(spark),
        make_table_loader(spark, data_dir, "word_updates"),
    )
    job.run(read_table_stream(spark, data_dir, "product_events"))
    ban_list_size = banned_words_current(spark, data_dir).agg(count("*")).scalar()
    return job.totals().withColumn("banned_words_count", ban_list_size)


def _read_products_and_ban_list(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, BanList]:
    return read_table(spark, data_dir, "product_events"), BanList.current(
        read_table(spark, data_dir, "word_updates")
    )


def _classify_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    ban_list = BanList.over_time(read_table(spark, data_dir, "word_updates"))
    return moderation.classify_products(
        read_table(spark, data_dir, "product_events"), ban_list
    )
