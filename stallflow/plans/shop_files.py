"""Jobs that validate and repair the shops' product files, as captured in the ``dropped_files`` table.

To publish files from an actual directory, see :mod:`stallflow.streaming.files`.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, octet_length, substr, zeroifnull

from stallflow.operators import shop_files
from stallflow.operators.sizing import repartition_if_needed
from stallflow.sources.tables import read_table

__all__ = [
    "product_collection_repair",
    "product_price_stock_repair",
    "product_schema_violations",
    "product_time_repair",
    "shop_file_audit",
]

SHOP_FOLDER = "shop/"


def shop_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, product count and size of every file in the shops' drop folder."""
    return _audited_files(spark, data_dir).select(
        "file_path",
        "status",
        zeroifnull(array_size("items")).cast("bigint").alias("products"),
        octet_length("content").cast("bigint").alias("size_bytes"),
    )


def product_time_repair(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2025, 1, 7, tzinfo=UTC)
) -> DataFrame:
    """Normalize each product's timestamps to epoch milliseconds. Unparseable strings fall back to ``now``."""
    return _select_product_fields(spark, data_dir, shop_files.repair_timestamps(now))


def product_price_stock_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each product's price and stock to one typed schema, whether sent as objects, numbers or strings."""
    return _select_product_fields(spark, data_dir, shop_files.repair_price_and_stock())


def product_collection_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each product's tags, image URLs and specifications to arrays, regardless of input type."""
    return _select_product_fields(spark, data_dir, shop_files.repair_collections())


def product_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the shops' raw, unrepaired products against the registered product schema and return the violations."""
    return shop_files.find_schema_violations(
        shop_files.products(_audited_files(spark, data_dir))
    )


def _audited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "dropped_files").filter(
        col("file_path").startswith(SHOP_FOLDER)
    )
    return shop_files.audit(
        repartition_if_needed(files).withColumn(
            "file_name", substr("file_path", lit(len(SHOP_FOLDER) + 1))
        )
    )


def _select_product_fields(
    spark: SparkSession, data_dir: str, fields: dict[str, Column]
) -> DataFrame:
    products = shop_files.products(_audited_files(spark, data_dir))
    return products.withColumns(fields).select(*shop_files.PRODUCT_ID_COLUMNS, *fields)
