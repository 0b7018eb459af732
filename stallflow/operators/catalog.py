"""Product catalog: the latest version of each product in each store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, make_date, max_by, struct

from stallflow.schemas import EVENT_ORDER_COLUMNS

KEY_COLUMNS = ("store_id", "product_id")

CATALOG_ENTRY_SCHEMA = """
    store_id string, product_id string, seq bigint, name string, category string, amount double, currency string,
    available int, updated_at bigint, ts timestamp, versions bigint"""


def has_key() -> Column:
    return isnotnull("store_id") & isnotnull("product_id")


def to_catalog_entries(products: DataFrame) -> DataFrame:
    """Convert product events with a non-null key to catalog entries with a version count of 1."""
    return products.filter(has_key()).select(
        *(
            *KEY_COLUMNS,
            "seq",
            "name",
            "category",
            "price.amount",
            "price.currency",
            "stock.available",
            "updated_at",
            "ts",
        ),
        lit(1).alias("versions"),
    )


def newest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per product by the shop's ``updated_at``, so a late stale version can't overwrite it."""
    version = struct(*entries.drop(*KEY_COLUMNS, "versions").columns)
    merged = entries.groupBy(*KEY_COLUMNS).agg(
        max_by(version, struct("updated_at", *EVENT_ORDER_COLUMNS)).alias("newest"),
        F.sum("versions").alias("versions"),
    )
    return merged.select(*KEY_COLUMNS, "newest.*", "versions")


def aggregate_daily_stock(lake_products: DataFrame) -> DataFrame:
    """Aggregate product event counts, counts with a brand, and stock totals by lake partition date and category."""
    return lake_products.groupBy(
        make_date("year", "month", "day").alias("day"), "category"
    ).agg(
        count("*").alias("products"),
        count("brand").alias("with_brand"),
        F.sum("stock.available").alias("available"),
        F.sum("stock.reserved").alias("reserved"),
    )
