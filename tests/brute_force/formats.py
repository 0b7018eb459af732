"""Helpers for strict JSON parsing, ISO timestamps and Avro serialization of search records."""

import json
from datetime import UTC, datetime, timedelta
from io import BytesIO

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
INVALID_JSON = object()


def strip(text: str | None) -> str:
    return (text or "").strip()


def sort_events(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: (row["ts"], row["seq"]))


def parse_json(value: bytes | str | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            value.decode() if isinstance(value, bytes) else value or "",
            parse_constant=reject_constant,
        )
    except ValueError:
        return INVALID_JSON


def get(value: object, expected_type: type, *path: str):
    """Return the field at ``path`` if its type matches exactly, else None. Integers must fit in a signed long."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return (
        value
        if type(value) is expected_type
        and (expected_type is not int or fits_signed_int(value, 64))
        else None
    )


def fits_signed_int(number: int, bits: int) -> bool:
    return -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)


def parse_iso(text: str) -> datetime | None:
    try:
        ts = datetime.fromisoformat(text)
    except ValueError:
        return None
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


def from_micros(micros: int | None) -> datetime | None:
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def to_millis(ts: datetime) -> int:
    return (ts - EPOCH) // timedelta(milliseconds=1)


def encode_avro_long(number: int) -> bytes:
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    encoded = bytearray()
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, zigzag])


def avro_string(text: str) -> bytes:
    return encode_avro_long(len(text.encode())) + text.encode()


def encode_search_frame(client_id: str, words: list[str], timestamp_ms: int) -> bytes:
    block = (
        encode_avro_long(len(words)) + b"".join(map(avro_string, words))
        if words
        else b""
    )
    return (
        b"\0\0\0\0\1"
        + avro_string(client_id)
        + block
        + b"\0"
        + encode_avro_long(timestamp_ms)
    )


def decode_search_frame(value: bytes | None) -> tuple:
    """Decode a search frame into (status, schema_id, client_id, words, timestamp_ms)."""
    if not value:
        return "empty", None, None, None, None
    if len(value) < 5 or value[0]:
        return "not_framed", None, None, None, None
    schema_id = int.from_bytes(value[1:5], signed=True)
    if schema_id != 1:
        return "unknown_schema", schema_id, None, None, None
    payload = BytesIO(value[5:])

    def read_bytes(size: int) -> bytes:
        chunk = payload.read(size)
        if len(chunk) != size:
            raise ValueError("cut off")
        return chunk

    def read_long() -> int:
        varint_bytes = [read_bytes(1)[0]]
        while varint_bytes[-1] >= 128:
            varint_bytes.append(read_bytes(1)[0])
        value_bits, sign_bit = divmod(
            sum(byte % 128 * 128**i for i, byte in enumerate(varint_bytes)), 2
        )
        return -value_bits - 1 if sign_bit else value_bits

    try:
        client_id, words = read_bytes(read_long()).decode(), []
        while item_count := read_long():
            if item_count < 0:
                read_long()
            words += [read_bytes(read_long()).decode() for _ in range(abs(item_count))]
        timestamp_ms = read_long()
    except ValueError:
        return "corrupt", 1, None, None, None
    return (
        ("corrupt", 1, None, None, None)
        if payload.read()
        else ("ok", 1, client_id, words, timestamp_ms)
    )
