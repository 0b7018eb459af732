"""Reference implementations for exhaustive BM25 full-text search and per-value Avro encoding."""

import math
import re
import struct
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime

from stallflow.schemas import PRODUCT_AVRO_SCHEMAS
from tests.brute_force.clients import accepted_searches
from tests.brute_force.formats import (
    encode_avro_long,
    avro_string,
    get,
    parse_json,
    to_millis,
)
from tests.brute_force.topics import position, records
from tests.support import Tables


def tokenize(*texts: object) -> list[str]:
    return [
        token.lower()
        for text in texts
        if isinstance(text, str)
        for token in re.findall(r"[^\W_]+", text)
    ]


def rank_top_hits(
    documents: Mapping[str, dict], terms: Iterable[str], limit: int = 10
) -> Iterator[tuple]:
    text_fields = ("name", "category", "brand", "filtered_description")
    term_freqs = {
        doc_id: Counter(
            tokenize(*map(product.get, text_fields), *get(product, list, "tags") or [])
        )
        for doc_id, product in documents.items()
    }
    doc_lengths = {doc_id: freqs.total() for doc_id, freqs in term_freqs.items()}
    avg_doc_length = sum(doc_lengths.values()) / max(len(term_freqs), 1)
    for term in set(terms):
        scores = Counter()
        for token in set(tokenize(term)):
            postings = {
                doc_id: freqs[token]
                for doc_id, freqs in term_freqs.items()
                if token in freqs
            }
            idf = math.log(
                1 + (len(term_freqs) - len(postings) + 0.5) / (len(postings) + 0.5)
            )
            for doc_id, tf in postings.items():
                scores[doc_id] += (
                    idf
                    * tf
                    * 2.2
                    / (tf + 1.2 * (0.25 + 0.75 * doc_lengths[doc_id] / avg_doc_length))
                )
        for rank, doc_id in enumerate(
            sorted(scores, key=lambda hit_id: (-round(scores[hit_id], 6), hit_id))[
                :limit
            ],
            1,
        ):
            result_fields = (
                get(documents[doc_id], str, field) for field in ("product_id", "name")
            )
            yield term, rank, doc_id, *result_fields, scores[doc_id], len(scores)


def search_index_serving(tables: Tables) -> Iterator[tuple]:
    def get_period(ts: datetime | None) -> int:
        boundaries = [
            datetime(2024, 12, 28, tzinfo=UTC),
            datetime(2025, 1, 2, tzinfo=UTC),
        ]
        return 3 if ts is None else 1 + bisect_right(boundaries, ts)

    for period in (1, 2, 3):
        documents = {
            "primary.{}+{}+{}".format(*position(record)): value
            for record in records(tables, "shop-clear")
            if get_period(record["ts"]) <= period
            and isinstance(value := parse_json(record["record_value"]), dict)
        }
        terms = (
            term
            for _, term, ts in accepted_searches(tables)
            if get_period(ts) == period
        )
        yield from ((period, *hit) for hit in rank_top_hits(documents, terms))


def encode_avro(value: object, schema: object) -> bytes:
    if isinstance(schema, list):
        union_index = schema.index("null") ^ (value is not None)
        return encode_avro_long(union_index) + (
            b"" if value is None else encode_avro(value, schema[union_index])
        )
    if value is None:
        raise ValueError("null is forbidden here")
    match schema:
        case {"type": "record", "fields": fields}:
            return b"".join(
                encode_avro(value[field["name"]], field["type"]) for field in fields
            )
        case {"type": "array", "items": item_schema}:
            block = encode_avro_long(len(value)) + b"".join(
                encode_avro(item, item_schema) for item in value
            )
            return block + b"\0" if value else b"\0"
        case "string":
            return avro_string(value)
        case "bytes":
            return encode_avro_long(len(value)) + value
        case "int" | "long":
            return encode_avro_long(value)
    return struct.pack({"boolean": "?", "float": "<f", "double": "<d"}[schema], value)


def product_avro_topic(tables: Tables) -> Iterator[tuple]:
    for row in tables.rows("product_events"):
        schema_id = 2 if row["ts"] < datetime(2024, 12, 31, tzinfo=UTC) else 3
        received_at = to_millis(row["ts"]) if schema_id == 3 else -1
        frame = schema_id.to_bytes(5)
        for field in PRODUCT_AVRO_SCHEMAS[schema_id]["fields"]:
            try:
                frame += encode_avro(row.get(field["name"], received_at), field["type"])
            except ValueError:
                yield row["seq"], schema_id, field["name"], *[None] * 7
                break
        else:
            summary = row["name"], row["category"], row["price"]["amount"], row["tags"]
            yield row["seq"], schema_id, None, frame.hex(), *summary, [
                image["url"] for image in row["images"]
            ], received_at
