"""Explicit schemas for the input tables and topic records. Schema inference is never used."""

PRICE_TYPE = "struct<amount: double, currency: string>"
STOCK_TYPE = "struct<available: int, reserved: int>"
IMAGES_TYPE = "array<struct<url: string, alt: string>>"
SPECIFICATIONS_TYPE = "struct<weight: string, dimensions: string, battery_life: string, water_resistance: string>"

# Events are ordered by timestamp, with arrival order as the tiebreaker.
EVENT_ORDER_COLUMNS = ("ts", "seq")

# The unique key of a topic log record. Rows with the same values in these columns are duplicates.
POSITION_COLUMNS = ("topic", "partition_id", "record_offset")

TABLE_SCHEMAS = {
    "dropped_files": "file_path string, modified_at timestamp, content string",
    "product_events": f"""
        seq bigint, ts timestamp, product_id string, name string, description string, price {PRICE_TYPE},
        category string, brand string, stock {STOCK_TYPE}, sku string, tags array<string>, images {IMAGES_TYPE},
        specifications {SPECIFICATIONS_TYPE}, created_at bigint, updated_at bigint, index_name string, store_id string""",
    "word_updates": """
        seq bigint, ts timestamp, word_list string, action string, word string, source string, request_id string""",
    "word_commands": """
        seq bigint, ts timestamp, command string, word string, words array<string>, confirm boolean,
        request_id string""",
    "search_requests": "seq bigint, ts timestamp, id_client string, word_search string",
    "api_requests": """
        seq bigint, ts timestamp, endpoint string, body_client_id string, query_client_id string,
        header_client_id string, search_words array<string>, max_messages int, read_all boolean""",
    "chat_messages": """
        seq bigint, ts timestamp, message_id string, sender string, receiver string, content string, sent_at string""",
    "block_events": "seq bigint, ts timestamp, user_id string, blocked_user_id string, action string",
    "topic_records": """
        topic string, partition_id int, record_offset bigint, ts timestamp, ts_type int, record_key binary,
        record_value binary""",
    "cdc_records": """
        topic string, partition_id int, record_offset bigint, ts timestamp, record_key string, record_value string""",
    "bean_samples": "ts timestamp, cluster_name string, instance string, job string, bean string, reading double",
    "exporter_rules": """
        rule_id bigint, job string, bean_pattern string, name_template string,
        labels array<struct<label_name: string, label_value: string>>, metric_type string, value_factor double,
        fixed_value double""",
}

# The registered product schema that shops are expected to follow.
SHOP_PRODUCT_SCHEMA = f"""
    product_id string, name string, description string, price {PRICE_TYPE}, category string, brand string, stock {STOCK_TYPE},
    sku string, tags array<string>, images {IMAGES_TYPE}, specifications {SPECIFICATIONS_TYPE}, created_at bigint,
    updated_at bigint, index string, store_id string"""

# Schema of a product that passed moderation.
CLEAN_PRODUCT_SCHEMA = f"""
    product_id string, name string, original_description string, filtered_description string, price {PRICE_TYPE},
    category string, brand string, stock struct<available: bigint, reserved: bigint>, sku string, tags array<string>,
    images {IMAGES_TYPE}, specifications map<string, string>, created_at bigint, updated_at bigint, index string,
    store_id string, has_profanity boolean, profanity_count int, banned_words_found array<string>,
    filter_timestamp string"""

# Row schemas of the CDC source tables. Timestamps are serialized as epoch microseconds.
USER_SCHEMA = "id bigint, name string, email string, created_at timestamp"
ORDER_SCHEMA = (
    "id bigint, user_id bigint, product_name string, quantity int, order_date timestamp"
)


def _required_object_schema(**properties: dict) -> dict:
    return {"type": "object", "properties": properties, "required": list(properties)}


_STRING = {"type": "string"}
_INTEGER = {"type": "integer"}
_STRING_ARRAY = {"type": "array", "items": _STRING}

# The registered JSON Schema for each topic.
TOPIC_SCHEMAS = {
    "test-topic": {"properties": {"id": _INTEGER, "name": _STRING}, "required": ["id"]},
    "requests": _required_object_schema(
        id=_INTEGER, content=_STRING, timestamp=_STRING
    ),
    "client-recommendations": _required_object_schema(
        client_id=_STRING,
        product_name=_STRING,
        match_count=_INTEGER,
        matched_words=_STRING_ARRAY,
    ),
    "shop-clear": _required_object_schema(
        product_id=_STRING,
        name=_STRING,
        category=_STRING,
        tags=_STRING_ARRAY,
        price=_required_object_schema(amount={"type": "number"}, currency=_STRING),
    ),
}


def _avro_record(name: str, /, **fields: object) -> dict:
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": field_name, "type": avro_type}
            for field_name, avro_type in fields.items()
        ],
    }


_AVRO_PRODUCT_FIELDS = {
    **dict.fromkeys(("product_id", "name", "description"), "string"),
    "price": _avro_record("Price", amount="double", currency="string"),
    **dict.fromkeys(("category", "brand"), "string"),
    "stock": _avro_record("Stock", available="int", reserved="int"),
    "sku": "string",
    "tags": {"type": "array", "items": "string"},
    "images": {
        "type": "array",
        "items": _avro_record("Image", url="string", alt="string"),
    },
    "specifications": _avro_record(
        "Specifications",
        **dict.fromkeys(
            ("weight", "dimensions", "battery_life", "water_resistance"), "string"
        ),
    ),
    **dict.fromkeys(("created_at", "updated_at"), "long"),
    **dict.fromkeys(("index_name", "store_id"), "string"),
}


def _evolved_avro_product_schema() -> dict:
    """Build the product schema with ``sku`` dropped, ``category`` nullable and ``received_at`` (epoch ms) added."""
    fields = {
        name: avro_type
        for name, avro_type in _AVRO_PRODUCT_FIELDS.items()
        if name != "sku"
    } | {"category": ["null", "string"]}
    record = _avro_record("Product", **fields)
    return record | {
        "fields": [
            *record["fields"],
            {"name": "received_at", "type": "long", "default": -1},
        ]
    }


# The registered Avro schemas for product events, keyed by schema ID.
PRODUCT_AVRO_SCHEMAS = {
    2: _avro_record("Product", **_AVRO_PRODUCT_FIELDS),
    3: _evolved_avro_product_schema(),
}
