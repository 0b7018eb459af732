"""Reference implementations for shop file auditing, product repair and schema validation."""

import json
import re
from collections.abc import Iterator
from decimal import Decimal

from tests.brute_force.formats import (
    fits_signed_int,
    get,
    parse_iso,
    parse_json,
    to_millis,
)
from tests.support import Tables

NOW_MS = 1_736_208_000_000

# Each schema entry is a Python type, a bit width (signed integer), a dict (object) or a one-element list (array).
PRODUCT_SHAPE = {
    **dict.fromkeys(
        (
            "product_id",
            "name",
            "description",
            "category",
            "brand",
            "sku",
            "index",
            "store_id",
        ),
        str,
    ),
    "created_at": 64,
    "updated_at": 64,
    "price": {"amount": float, "currency": str},
    "stock": {"available": 32, "reserved": 32},
    "specifications": dict.fromkeys(
        ("weight", "dimensions", "battery_life", "water_resistance"), str
    ),
    "tags": [str],
    "images": [{"url": str, "alt": str}],
}


def audit_files(tables: Tables) -> Iterator[tuple[dict, str, list[dict]]]:
    for file in tables.rows("dropped_files"):
        directory, _, relative_path = file["file_path"].partition("/")
        parsed = parse_json(file["content"])
        items = parsed if isinstance(parsed, list) else [parsed]
        if directory != "shop":
            continue
        if "/" in relative_path or not relative_path.endswith(".json"):
            yield file, "ignored", []
        elif "_processed" in relative_path:
            yield file, "already_processed", []
        elif not all(isinstance(item, dict) for item in items):
            yield file, "invalid", []
        else:
            yield file, "published" if items else "empty", items


def products(tables: Tables) -> Iterator[tuple[dict, int, dict]]:
    return (
        (file, index, product)
        for file, _, items in audit_files(tables)
        for index, product in enumerate(items)
    )


def millis(value: object) -> int | None:
    if isinstance(value, int | float):
        epoch_value = Decimal(int(value))
    elif not isinstance(value, str):
        return None
    elif value.isascii() and value.replace(".", "", 1).isdigit():
        epoch_value = Decimal(value)
    else:
        ts = parse_iso(value.strip())
        return to_millis(ts) if ts else NOW_MS
    epoch_ms = int(epoch_value * 1000 if epoch_value < 10**10 else epoch_value)
    return epoch_ms if fits_signed_int(epoch_ms, 64) else None


def coerce_amount(value: object) -> float:
    if isinstance(value, str) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", value.strip(), re.ASCII | re.I
    ):
        return float(value)
    return float(value) if isinstance(value, int | float) else 0.0


def coerce_count(value: object) -> int:
    is_numeric = (
        isinstance(value, int | float)
        or isinstance(value, str)
        and re.fullmatch(r"[+-]?[0-9]+", value.strip())
    )
    return int(value) if is_numeric and fits_signed_int(int(value), 64) else 0


def as_text(value: object) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=",:", ensure_ascii=False)
    )


def repair_product(product: dict) -> dict:
    def repair_price(value: object) -> dict:
        fields = (
            {"currency": "USD", **value}
            if isinstance(value, dict)
            else {"currency": "USD", "amount": value}
        )
        amount = (
            {"amount": coerce_amount(fields["amount"])} if "amount" in fields else {}
        )
        return {**fields, **amount, "currency": get(fields, str, "currency")}

    def repair_stock(value: object) -> dict:
        fields = value if isinstance(value, dict) else {"available": value}
        return fields | {
            name: coerce_count(fields.get(name)) for name in ("available", "reserved")
        }

    repair_funcs = {
        "created_at": millis,
        "updated_at": millis,
        "price": repair_price,
        "stock": repair_stock,
        "tags": lambda value: (
            [value]
            if isinstance(value, str)
            else list(map(as_text, get(value, list) or []))
        ),
        "images": lambda value: get(value, list) or [],
        "specifications": lambda value: get(value, dict) or {},
    }
    return {
        name: repair_funcs[name](value) if name in repair_funcs else value
        for name, value in product.items()
    }


def record_key(product: dict) -> str:
    return (
        str(product["product_id"])
        if type(product.get("product_id")) in (str, int)
        else ""
    )


def extract_price_and_stock(product: dict) -> tuple:
    price = product.get("price", {})
    stock = product.get("stock", {})
    return (
        price.get("amount"),
        price.get("currency"),
        stock.get("available"),
        stock.get("reserved"),
    )


def violations(value: object, schema: object, path: str) -> Iterator[tuple[str, str]]:
    if value is None:
        yield path, "null"
    elif isinstance(schema, dict) and isinstance(value, dict):
        for name, field_schema in schema.items():
            field_path = f"{path}.{name}".lstrip(".")
            yield from (
                violations(value[name], field_schema, field_path)
                if name in value
                else [(field_path, "missing")]
            )
    elif isinstance(schema, list) and isinstance(value, list):
        for index, item in enumerate(value):
            yield from violations(item, schema[0], f"{path}[{index}]")
    elif type(value) is int and isinstance(schema, int):
        yield from [] if fits_signed_int(value, schema) else [(path, "wrong_type")]
    elif type(value) is not schema and (type(value), schema) != (int, float):
        yield path, "wrong_type"


def shop_file_audit(tables: Tables) -> Iterator[tuple]:
    for file, status, items in audit_files(tables):
        yield file["file_path"], status, len(items), len(file["content"].encode())


def product_time_repair(tables: Tables) -> Iterator[tuple]:
    for file, index, product in products(tables):
        yield file["file_path"], index, millis(product.get("created_at")), millis(
            product.get("updated_at")
        )


def product_price_stock_repair(tables: Tables) -> Iterator[tuple]:
    return (
        (file["file_path"], index, *extract_price_and_stock(repair_product(product)))
        for file, index, product in products(tables)
    )


def product_collection_repair(tables: Tables) -> Iterator[tuple]:
    for file, index, product in products(tables):
        tags, images, specifications = map(
            repair_product(product).get, ("tags", "images", "specifications")
        )
        urls = images and [get(image, str, "url") for image in images]
        spec_entries = [
            name if value is None else f"{name}={as_text(value)}"
            for name, value in (specifications or {}).items()
        ]
        yield file["file_path"], index, tags, urls, (
            None if specifications is None else sorted(spec_entries)
        )


def product_schema_violations(tables: Tables) -> Iterator[tuple]:
    for file, index, product in products(tables):
        yield from (
            (file["file_path"], index, *violation)
            for violation in violations(product, PRODUCT_SHAPE, "")
        )
