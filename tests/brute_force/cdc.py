"""Reference implementations for CDC event decoding and table reconstruction."""

from collections import defaultdict
from collections.abc import Iterator

from tests.brute_force.formats import fits_signed_int, from_micros, get, parse_json
from tests.brute_force.topics import position, records
from tests.support import Tables

OPERATIONS = {"c": "CREATE", "u": "UPDATE", "d": "DELETE", "r": "READ", "t": "TRUNCATE"}
SIDES = {"c": "after", "u": "after", "r": "after", "d": "before"}


def classify_cdc_records(
    tables: Tables, *topics: str
) -> Iterator[tuple[dict, str, object]]:
    for record in records(tables, *topics, table="cdc_records"):
        event = parse_json(record["record_value"])
        if isinstance(event, dict) and {"schema", "payload"} <= event.keys():
            event = event["payload"]
        if not record["record_value"]:
            yield record, "tombstone", None
        elif not isinstance(event, dict):
            yield record, "invalid", None
        else:
            yield record, "flat" if get(event, str, "op") is None else "envelope", event


def extract_user_fields(row: object) -> tuple:
    return (
        get(row, str, "name"),
        get(row, str, "email"),
        from_micros(get(row, int, "created_at")),
    )


def extract_order_fields(row: object) -> tuple:
    quantity = get(row, int, "quantity")
    quantity = quantity if quantity is None or fits_signed_int(quantity, 32) else None
    return (
        get(row, int, "user_id"),
        get(row, str, "product_name"),
        quantity,
        from_micros(get(row, int, "order_date")),
    )


def cdc_decode(tables: Tables) -> Iterator[tuple]:
    for record, record_type, event in classify_cdc_records(tables):
        if record_type != "envelope":
            yield *position(record), record_type, None, None, None, None, None, get(
                event, int, "id"
            )
            continue
        captured_ms = get(event, int, "ts_ms")
        yield (
            *position(record),
            record_type,
            OPERATIONS.get(event["op"], f"Unknown ({event['op']})"),
            get(event, str, "source", "table"),
            get(event, int, "source", "lsn"),
            from_micros(captured_ms and captured_ms * 1000),
            get(event, int, "before", "id"),
            get(event, int, "after", "id"),
        )


def cdc_unwrap(tables: Tables) -> Iterator[tuple]:
    for record, record_type, event in classify_cdc_records(tables):
        if record_type == "tombstone":
            row, deleted = None, None
        elif record_type == "flat":
            row = event
            deleted = str(event.get("__deleted") == "true").lower()
        elif (
            record_type == "envelope"
            and event["op"] in SIDES
            and isinstance(event.get(SIDES[event["op"]]), dict)
        ):
            row = event[SIDES[event["op"]]]
            deleted = str(event["op"] == "d").lower()
        else:
            continue
        yield *position(record), record["record_key"], deleted, get(
            row, int, "id"
        ), *extract_user_fields(row), *extract_order_fields(row)


def changes(
    tables: Tables, table: str
) -> tuple[dict[int, list[tuple]], list[int], list[tuple]]:
    """Return (lsn, op, row) changes per ID in LSN order, truncate LSNs and the positions of invalid records."""
    by_id = defaultdict(dict)
    truncate_lsns = []
    invalid = []
    for record, record_type, event in classify_cdc_records(
        tables, f"customers.public.{table}"
    ):
        op, lsn = get(event, str, "op"), get(event, int, "source", "lsn")
        row = event.get(SIDES[op]) if op in SIDES else None
        if lsn is not None and op == "t":
            truncate_lsns.append(lsn)
        elif lsn is not None and get(row, int, "id") is not None:
            by_id[row["id"]][lsn] = (lsn, op, row)
        elif record_type != "tombstone":
            invalid.append(position(record))
    return (
        {key: [by_lsn[lsn] for lsn in sorted(by_lsn)] for key, by_lsn in by_id.items()},
        truncate_lsns,
        invalid,
    )


def current(tables: Tables, table: str) -> Iterator[tuple[dict, int]]:
    by_id, truncate_lsns, _ = changes(tables, table)
    for *_, (lsn, op, row) in by_id.values():
        if op != "d" and all(lsn > truncate_lsn for truncate_lsn in truncate_lsns):
            yield row, lsn


def cdc_users_current(tables: Tables) -> Iterator[tuple]:
    return (
        (row["id"], *extract_user_fields(row), lsn)
        for row, lsn in current(tables, "users")
    )


def cdc_replica_stream(tables: Tables) -> Iterator[tuple]:
    return (
        (row["id"], *extract_order_fields(row), lsn)
        for row, lsn in current(tables, "orders")
    )


def cdc_order_history(tables: Tables) -> Iterator[tuple]:
    by_id, truncate_lsns, _ = changes(tables, "orders")
    for order_id, history in by_id.items():
        versions = [change for change in history if change[1] != "d"]
        for version, (lsn, op, row) in enumerate(versions, 1):
            end_events = [
                (truncate_lsn, 0, "truncate")
                for truncate_lsn in truncate_lsns
                if truncate_lsn >= lsn
            ]
            end_events += [
                (end_lsn, 1, "delete" if end_op == "d" else "change")
                for end_lsn, end_op, _ in history
                if end_lsn > lsn
            ]
            to_lsn, _, ended_by = min(end_events, default=(None, None, None))
            yield order_id, version, op, *extract_order_fields(row)[
                :3
            ], lsn, to_lsn, ended_by


def cdc_user_order_totals(tables: Tables) -> Iterator[tuple]:
    users = {key: (name, email) for key, name, email, *_ in cdc_users_current(tables)}
    orders = defaultdict(list)
    for _, user_id, *fields, _ in cdc_replica_stream(tables):
        orders[user_id].append(fields)
    for key in users.keys() | orders.keys():
        names, quantities, dates = (
            [order[i] for order in orders[key] if order[i] is not None]
            for i in range(3)
        )
        status = "known" if key in users else "unassigned" if key is None else "orphan"
        totals = (
            len(orders[key]),
            sum(quantities),
            len(set(names)),
            max(dates, default=None),
        )
        yield key, status, *users.get(key, (None, None)), *totals


def compute_capture_lags(tables: Tables) -> dict[tuple, list[int]]:
    """Return sorted commit-to-capture lags in milliseconds, grouped by topic and date."""
    groups = defaultdict(list)
    for record, record_type, event in classify_cdc_records(tables):
        captured_ms = get(event, int, "ts_ms")
        committed_ms = get(event, int, "source", "ts_ms")
        if record_type == "envelope" and None not in (captured_ms, committed_ms):
            groups[record["topic"], record["ts"].date()].append(
                captured_ms - committed_ms
            )
    return {key: sorted(lags) for key, lags in groups.items()}
