"""Validate the shops' product files for publishing, and extract and repair their products.

Each file is a row of ``file_path``, ``file_name`` (relative to the drop folder), ``modified_at`` and ``content``.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    forall,
    from_json,
    get_json_object,
    inline,
    isnotnull,
    isnull,
    lit,
    parse_json,
    posexplode_outer,
    regexp_extract,
    to_json,
    to_variant_object,
    transform,
    try_element_at,
    unix_millis,
    when,
)

from stallflow.functions import json_values as J
from stallflow.functions import product_fields as repair
from stallflow.functions.columns import let, with_column_once
from stallflow.functions.times import time_or_now
from stallflow.schemas import SHOP_PRODUCT_SCHEMA

EXTENSION = ".json"
PROCESSED_SUFFIX = "_processed"

PUBLISHED = "published"
INVALID = "invalid"
TOO_LARGE = "too_large"

PRODUCT_ID_COLUMNS = ("file_path", "item_no")

# Returns the named product field as a variant.
FieldGetter = Callable[[str], Column]


def _product_field(name: str) -> Column:
    return J.get_member("product", name)


def audit(files: DataFrame, processed_suffix: str = PROCESSED_SUFFIX) -> DataFrame:
    """Add each file's ``status`` and, if it can be published, its product objects as ``items``.

    A file must be a JSON object or an array of objects. Any other element makes the whole file invalid. A file over
    the variant size limit is parsed product by product, and is ``too_large`` only if a single product exceeds the limit.
    """
    name = col("file_name")
    skip_reason = when(name.contains("/") | ~name.endswith(EXTENSION), "ignored").when(
        name.contains(processed_suffix), "already_processed"
    )
    parsed = with_column_once(
        files, "json", when(isnull(skip_reason), J.parse_strict("content"))
    )
    split_items = transform(
        J.split_json_objects("content"), lambda text: J.parse_strict(text)
    )
    items = (
        when(J.is_object("json"), array("json"))
        .when(isnotnull("json"), J.items("json"))
        .when(isnull(skip_reason), split_items)
    )
    content_status = (
        when(array_size("items") == 0, "empty")
        .when(forall("items", lambda item: J.is_object(item)), PUBLISHED)
        .when(isnull("json") & isnotnull("items"), TOO_LARGE)
    )
    status = coalesce(skip_reason, content_status, lit(INVALID))
    with_status = with_column_once(
        with_column_once(parsed, "items", items), "status", status
    )
    return with_status.withColumn(
        "items", when(col("status") == PUBLISHED, col("items"))
    ).drop("json")


def products(audited: DataFrame) -> DataFrame:
    """Return one row per product in the published files, as a variant and JSON text, with a zero-based ``item_no``."""
    return with_products(audited).filter("item_no IS NOT NULL")


def with_products(audited: DataFrame) -> DataFrame:
    """Like :func:`products`, but keep one row with a null ``item_no`` for each file without products."""
    parse_attempts = (
        from_json(text, "array<string>")
        for text in (col("content"), J.fit_parser_limits("content"))
    )
    texts = when(col("content").rlike(r"\A\s*\["), coalesce(*parse_attempts)).otherwise(
        array("content")
    )
    pairs = when(
        isnotnull("items"),
        arrays_zip(col("items").alias("product"), texts.alias("product_json")),
    )
    file_columns = audited.drop("content", "items").columns
    exploded = audited.select(
        *file_columns, posexplode_outer(pairs).alias("item_no", "item")
    )
    return exploded.select(*file_columns, "item_no", "item.*")


def repair_timestamps(
    now: datetime | None = None, get_field: FieldGetter = _product_field
) -> dict[str, Column]:
    now_ms = unix_millis(time_or_now(now))
    return {
        name: repair.parse_epoch_millis(get_field(name), now_ms)
        for name in ("created_at", "updated_at")
    }


def repair_price_and_stock(
    get_field: FieldGetter = _product_field,
) -> dict[str, Column]:
    price = get_field("price")
    stock = get_field("stock")
    return {
        "amount": repair.amount(price),
        "currency": repair.currency(price),
        "available": repair.available(stock),
        "reserved": repair.reserved(stock),
    }


def repair_collections() -> dict[str, Column]:
    return {
        "tags": repair.parse_tags(_product_field("tags"), col("product_json")),
        "image_urls": repair.image_urls(_product_field("images")),
        "specifications": repair.parse_specifications(
            _product_field("specifications"), col("product_json")
        ),
    }


def record_key() -> Column:
    """Return the product id if it is a string or an integer, otherwise the empty string."""
    product_id = _product_field("product_id")
    # Integers wider than 64 bits are stored like fractional numbers, so only the raw JSON text can identify them.
    digits = regexp_extract(
        get_json_object("product_json", "$.product_id"), r"\A-?[0-9]+\z", 0
    )
    return (
        when(
            J.is_string(product_id) | J.is_integer(product_id),
            J.try_convert(product_id, "string"),
        )
        .when(J.is_number(product_id), digits)
        .otherwise("")
    )


def build_repaired_json(now: datetime | None = None) -> Column:
    """Return the repaired product as JSON text. Fields that need no repair, including unknown ones, pass through."""
    null, empty_array, empty_object = (
        parse_json(lit(text)) for text in ("null", "[]", "{}")
    )

    # Every variant field access makes a copy, so unpack the product into a map only once.
    def repair_fields(fields: Column) -> Column:
        def get_field(name: str) -> Column:
            return try_element_at(fields, lit(name))

        def get_object(name: str) -> Column:
            return when(J.is_object(get_field(name)), get_field(name)).otherwise(
                empty_object
            )

        values = {
            name: value.cast("variant")
            for name, value in repair_price_and_stock(get_field).items()
        }
        price = {
            "amount": values["amount"],
            "currency": coalesce(values["currency"], null),
        }
        stock = {"available": values["available"], "reserved": values["reserved"]}
        repaired = {
            **{
                name: coalesce(ts.cast("variant"), null)
                for name, ts in repair_timestamps(now, get_field).items()
            },
            "price": to_variant_object(J.with_members(get_object("price"), price)),
            "stock": to_variant_object(J.with_members(get_object("stock"), stock)),
            "tags": repair.parse_tags(get_field("tags"), col("product_json")).cast(
                "variant"
            ),
            "images": when(
                J.is_array(get_field("images")), get_field("images")
            ).otherwise(empty_array),
            "specifications": get_object("specifications"),
        }
        replacements = {
            name: when(isnotnull(get_field(name)), value)
            for name, value in repaired.items()
        }
        return J.replace_entries(fields, replacements)

    return to_json(let(J.members("product"), repair_fields))


def find_schema_violations(
    shop_products: DataFrame, schema: str = SHOP_PRODUCT_SCHEMA
) -> DataFrame:
    """Validate products against the registered schema before repair, returning one row per violation."""
    validated = with_column_once(
        shop_products,
        "violations",
        J.schema_violations("product", J.struct_type(schema)),
    )
    return validated.select(*PRODUCT_ID_COLUMNS, inline("violations"))
