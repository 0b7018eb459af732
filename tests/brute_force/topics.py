"""Reference implementations of the jobs that decode and route topic records."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import datetime
from functools import cache
from itertools import batched

from stallflow.schemas import TOPIC_SCHEMAS
from tests.brute_force.formats import (
    EPOCH,
    INVALID_JSON,
    get,
    parse_iso,
    parse_json,
    decode_search_frame,
    strip,
)
from tests.support import Tables

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def position(record: dict) -> tuple[str, int, int]:
    return record["topic"], record["partition_id"], record["record_offset"]


def records(tables: Tables, *topics: str, table: str = "topic_records") -> list[dict]:
    unique = {
        position(record): record
        for record in tables.rows(table)
        if not topics or record["topic"] in topics
    }
    return [unique[key] for key in sorted(unique)]


def lenient_decode(tables: Tables) -> Iterator[tuple]:
    for record in records(tables):
        value = record["record_value"] or b""
        text = value.decode(errors="replace")
        parsed = parse_json(value)
        if not value:
            yield *position(record), "empty", None, None, None
        elif text.encode() != value:
            yield *position(record), "binary", None, None, value.hex()
        elif parsed is INVALID_JSON:
            yield *position(record), "text", None, text, value.hex()
        else:
            yield *position(record), "json", JSON_TYPES.get(
                type(parsed), "null"
            ), text, None


def avro_search_decode(tables: Tables) -> Iterator[tuple]:
    return (
        (*position(record)[1:], *decode_search_frame(record["record_value"]))
        for record in records(tables, "client-searches")
    )


def json_schema_violations(tables: Tables) -> Iterator[tuple]:
    for record in records(tables, "test-topic"):
        value = parse_json(record["record_value"])
        fields = value if isinstance(value, dict) else {"id": 0}
        identifier = fields.get("id", 0)
        checks = {
            "not_json": value is INVALID_JSON and record["record_value"] is not None,
            "id_missing": "id" not in fields,
            "id_type": type(identifier) not in (int, float) or identifier % 1 != 0,
            "name_type": not isinstance(fields.get("name", ""), str),
        }
        if any(checks.values()):
            yield *position(record)[1:], [
                violation for violation, failed in checks.items() if failed
            ]


def topic_schema_audit(tables: Tables) -> Iterator[tuple]:
    def find_violations(
        value: object, schema: dict, path: str
    ) -> Iterator[tuple[str, str]]:
        json_type = JSON_TYPES.get(type(value))
        if schema.get("type", json_type) not in (
            json_type,
            json_type == "number" and value % 1 == 0 and "integer",
        ):
            yield path, "wrong_type"
        elif json_type == "object":
            yield from (
                (f"{path}.{name}", "missing")
                for name in schema["required"]
                if name not in value
            )
            for name in schema["properties"].keys() & value.keys():
                yield from find_violations(
                    value[name], schema["properties"][name], f"{path}.{name}"
                )
        elif "items" in schema:
            for index, item in enumerate(value):
                yield from find_violations(item, schema["items"], f"{path}[{index}]")

    for record in records(tables, *TOPIC_SCHEMAS):
        if record["record_value"] is not None:
            value = parse_json(record["record_value"])
            violations = (
                [("$", "not_json")]
                if value is INVALID_JSON
                else find_violations(value, TOPIC_SCHEMAS[record["topic"]], "$")
            )
            yield from ((*position(record), *violation) for violation in violations)


def record_inspect(tables: Tables) -> Iterator[tuple]:
    for record in records(tables):
        value = record["record_value"] or b""
        ts = record["ts"]
        text = value.decode(errors="replace")
        yield (
            *position(record),
            (record["record_key"] or b"").decode(errors="replace") or None,
            len(value),
            (
                "N/A"
                if ts in (None, EPOCH)
                else ts.replace(tzinfo=None).isoformat(" ", "milliseconds")
            ),
            {0: "Unknown", 1: "Create", 2: "LogAppend"}.get(
                record["ts_type"], str(record["ts_type"])
            ),
            text[:500],
            len(text[500:]),
        )


def request_consumer_stream(tables: Tables) -> Iterator[tuple]:
    for record in records(tables, "requests"):
        value = parse_json(record["record_value"])
        raw_timestamp = get(value, str, "timestamp") or ""
        fields = (
            get(value, int, "id"),
            get(value, str, "content"),
            parse_iso(raw_timestamp) if len(raw_timestamp) > 10 else None,
        )
        if None in fields:
            yield *position(record)[1:], "undecodable", None, None, None
        else:
            yield *position(record)[1:], (
                "failed" if "error" in fields[1].lower() else "processed"
            ), *fields


def batch_outcome_counts(tables: Tables) -> Iterator[tuple]:
    partitions = defaultdict(list)
    for partition, offset, outcome, *_ in request_consumer_stream(tables):
        partitions[partition].append((offset, outcome))
    for partition, consumed in partitions.items():
        for batch_id, batch in enumerate(batched(consumed, 10)):
            offsets, outcomes = zip(*batch)
            counts = map(outcomes.count, ("processed", "failed", "undecodable"))
            yield partition, batch_id, len(batch), *counts, offsets[0], offsets[
                -1
            ] + 1, len(consumed)


def topic_rekey(tables: Tables) -> Iterator[tuple]:
    fields_by_topic = {
        "shop-clear": ("category", "name"),
        "client-searches": ("word_search", "id_client"),
    }
    for record in records(tables, *fields_by_topic):
        if isinstance(value := parse_json(record["record_value"]), dict):
            yield *position(record), *(
                get(value, str, name) for name in fields_by_topic[record["topic"]]
            )


def topic_mirror(tables: Tables) -> Iterator[tuple]:
    for record in records(
        tables, "shop-clear", "client-searches", "client-recommendations"
    ):
        topic, partition, offset = position(record)
        yield f"primary.{topic}", partition, offset, record["ts"], record[
            "record_key"
        ], record["record_value"]


def lake_landing_stream(tables: Tables) -> Iterator[tuple]:
    daily_partitions = defaultdict(list)
    for record in records(tables, "shop-clear", "client-searches"):
        value = parse_json(record["record_value"])
        is_search = record["topic"] == "client-searches"
        status, _, _, words, _ = decode_search_frame(record["record_value"])
        if isinstance(value, dict):
            words = [None] * (is_search and get(value, str, "word_search") is not None)
        if record["ts"] and (isinstance(value, dict) or is_search and status == "ok"):
            daily_partitions[record["topic"], record["ts"].date()].append(
                (record["ts"], len(words))
            )
    for (topic, day), rows in daily_partitions.items():
        timestamps, words = zip(*rows)
        yield topic, day.year, day.month, day.day, len(rows), min(timestamps), max(
            timestamps
        ), sum(words)


def search_index_stream(tables: Tables) -> Iterator[tuple]:
    for record in records(tables, "shop-clear"):
        if isinstance(value := parse_json(record["record_value"]), dict):
            fields = (
                get(value, str, name) for name in ("product_id", "name", "category")
            )
            yield "primary.{}+{}+{}".format(*position(record)), *fields, record[
                "record_value"
            ].decode()


def read_timestamped_objects(
    tables: Tables, topic: str
) -> list[tuple[datetime, int, dict]]:
    """Return a topic's timestamped JSON objects as sorted (timestamp, seq, object) tuples."""
    parsed = (
        (record, parse_json(record["record_value"]))
        for record in records(tables, topic)
        if record["ts"]
    )
    return sorted(
        (record["ts"], record["record_offset"] * 4096 + record["partition_id"], value)
        for record, value in parsed
        if isinstance(value, dict)
    )


def topic_search_feed(tables: Tables) -> Iterator[tuple]:
    by_category = defaultdict(list)
    for ts, _, product in read_timestamped_objects(tables, "shop-clear"):
        by_category[get(product, str, "category")].append(
            (ts, get(product, str, "name"))
        )
    for ts, seq, search in read_timestamped_objects(tables, "client-searches"):
        client, term = strip(get(search, str, "id_client")), strip(
            get(search, str, "word_search")
        )
        matches = [name for product_ts, name in by_category[term] if product_ts <= ts]
        names = [name for name in matches if name is not None]
        summary = (
            (term, len(matches), names[-1] if names else None, len(", ".join(names)))
            if matches
            else (None,) * 4
        )
        if client and term:
            yield seq, ts, client, term, *summary


def topic_lake_recommender(tables: Tables) -> Iterator[tuple]:
    product_tags = [
        (get(product, str, "name"), (get(tag, str) or "").lower(), description.lower())
        for _, _, product in read_timestamped_objects(tables, "shop-clear")
        for description in [get(product, str, "filtered_description") or ""]
        for tag in get(product, list, "tags") or []
    ]
    find_matches = cache(
        lambda word: [
            name
            for name, tag, description in product_tags
            if word in tag or word in description
        ]
    )
    hits = defaultdict(lambda: defaultdict(Counter))
    for record in records(tables, "client-searches"):
        _, _, client, words, _ = decode_search_frame(record["record_value"])
        if isinstance(search := parse_json(record["record_value"]), dict):
            client = get(search, str, "id_client")
            words = [get(search, str, "word_search")]
        for word in filter(
            None, map(strip, words if record["ts"] and strip(client) else [])
        ):
            for name in find_matches(word.lower()):
                hits[strip(client)][name][word] += 1
    for client, by_name in hits.items():
        top_products = sorted(
            by_name, key=lambda name: (-by_name[name].total(), name is None, name)
        )[:10]
        for rank, name in enumerate(top_products, 1):
            yield client, rank, name, by_name[name].total(), *zip(
                *sorted(by_name[name].items())
            )
