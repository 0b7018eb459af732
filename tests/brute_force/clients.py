"""Reference implementations for request intake, sessions, identities, recommendation serving and the word graph."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import timedelta
from itertools import permutations

from tests.brute_force.formats import (
    INVALID_JSON,
    encode_search_frame,
    get,
    parse_json,
    strip,
    to_millis,
)
from tests.brute_force.topics import position, records
from tests.support import Tables

ID_COLUMNS = ("body_client_id", "query_client_id", "header_client_id")


def get_explicit_client_id(request: dict) -> str | None:
    return next(filter(None, map(request.get, ID_COLUMNS)), None)


def resolve_client_id(request: dict) -> str:
    return get_explicit_client_id(request) or f"client_{request['seq']}"


def accepted_searches(tables: Tables) -> list[tuple]:
    """Return valid searches as (client_id, term, timestamp) tuples."""
    searches = (
        (strip(row["id_client"]), strip(row["word_search"]), row["ts"])
        for row in tables.rows("search_requests")
    )
    return [search for search in searches if all(search)]


def category_searches(tables: Tables) -> list[tuple]:
    categories = {row["category"] for row in tables.rows("product_events")}
    return [search for search in accepted_searches(tables) if search[1] in categories]


def search_intake(tables: Tables) -> Iterator[tuple]:
    for row in tables.rows("search_requests"):
        client_id = strip(row["id_client"])
        term = strip(row["word_search"])
        if client_id and term:
            yield row["seq"], "accepted", client_id, term, client_id, row[
                "ts"
            ].strftime("%Y-%m-%dT%H:%M:%S.%f")
        else:
            yield row["seq"], (
                "no_term" if client_id else "no_client"
            ), None, None, None, None


def keyword_search_intake(tables: Tables) -> Iterator[tuple]:
    for row in tables.rows("api_requests"):
        client_id = strip(resolve_client_id(row))
        words = list(filter(None, map(strip, row["search_words"] or [])))
        if row["endpoint"] != "/search":
            continue
        if client_id and words:
            fields = client_id, words, to_millis(row["ts"])
            yield row["seq"], "accepted", *fields, encode_search_frame(*fields).hex()
        else:
            yield row["seq"], (
                "no_words" if client_id else "no_client"
            ), None, None, None, None


def searched_words(tables: Tables) -> list[list[str]]:
    return [
        [word.lower() for word in words]
        for _, _, _, words, *_ in keyword_search_intake(tables)
        if words
    ]


def client_sessions_stream(tables: Tables) -> Iterator[tuple]:
    requests_by_client = defaultdict(list)
    for row in tables.rows("api_requests"):
        if row["endpoint"] not in ("/", "/health", "/debug", "/test_recommendations"):
            requests_by_client[resolve_client_id(row)].append(
                (row["ts"], row["endpoint"])
            )
    for client_id, requests in requests_by_client.items():
        timestamps, endpoints = zip(*requests)
        yield client_id, min(timestamps), max(timestamps), endpoints.count(
            "/search"
        ), endpoints.count("/recommendations"), len(requests_by_client)


def client_identity_groups(tables: Tables) -> Iterator[tuple]:
    ids_per_request = [
        {strip(row[column]) for column in ID_COLUMNS} - {""}
        for row in tables.rows("api_requests")
    ]
    groups = {}
    for client_ids in ids_per_request:
        merged = client_ids.union(
            *(groups.get(client_id, ()) for client_id in client_ids)
        )
        groups.update(dict.fromkeys(merged, merged))
    canonical_ids = {client_id: min(group) for client_id, group in groups.items()}
    request_counts = Counter(
        canonical_ids[min(client_ids)] for client_ids in ids_per_request if client_ids
    )
    return (
        (
            client_id,
            canonical_ids[client_id],
            len(group),
            request_counts[canonical_ids[client_id]],
        )
        for client_id, group in groups.items()
    )


def recommendation_serving(tables: Tables) -> Iterator[tuple]:
    by_key = defaultdict(list)
    timestamped_records = [
        record for record in records(tables, "client-recommendations") if record["ts"]
    ]
    for record in sorted(
        timestamped_records, key=lambda record: (record["ts"], position(record))
    ):
        by_key[record["record_key"]].append(record)
    for row in tables.rows("api_requests"):
        client_id, limit = get_explicit_client_id(row), (
            10 if row["max_messages"] is None else row["max_messages"]
        )
        if (
            row["endpoint"] != "/recommendations"
            or not client_id
            or not 1 <= limit <= 100
        ):
            continue
        within_timeout = [
            record
            for record in by_key[client_id.encode()]
            if record["ts"] <= row["ts"] + timedelta(seconds=3)
        ]
        visible_records = [
            record
            for record in within_timeout
            if row["read_all"] or record["ts"] > row["ts"]
        ]
        for rank, record in enumerate(visible_records[:limit], 1):
            payload = parse_json(record["record_value"])
            payload_type = (
                "empty"
                if not record["record_value"]
                else "raw" if payload is INVALID_JSON else "json"
            )
            yield row["seq"], rank, client_id, *position(record)[1:], record[
                "ts"
            ], payload_type, get(payload, str, "product_name")


def compute_word_pagerank(tables: Tables) -> dict[str, tuple[int, float]]:
    """Return each word's degree and PageRank in the co-occurrence graph, using power iteration."""
    graph = {word: Counter() for words in searched_words(tables) for word in words}
    for words in searched_words(tables):
        for word, neighbour in permutations(set(words), 2):
            graph[word][neighbour] += 1
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(120):
        contribs = {
            word: 0.85 * scores[word] / graph[word].total()
            for word in graph
            if graph[word]
        }
        teleport = (1 - 0.85 * sum(scores[word] for word in contribs)) / len(graph)
        scores = {
            word: teleport
            + sum(
                contribs[neighbour] * weight
                for neighbour, weight in graph[word].items()
            )
            for word in graph
        }
    return {word: (len(graph[word]), scores[word]) for word in graph}
