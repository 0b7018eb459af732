"""Edge-case rows for every input table: nulls, ties, duplicates, unusual Unicode and invalid encodings.

All data is synthetic, including the chat messages and the deliberately corrupted values. Values are sampled from short
lists with a fixed seed, so that keys and timestamps collide frequently.
"""

import json
from random import Random

import pyarrow as pa

from stallflow.operators.alerts import UNDER_REPLICATION_BEAN
from tests.brute_force.formats import encode_search_frame, encode_avro_long, avro_string
from tests.support import Tables, at, events

SECONDS_PER_DAY = 86_400
FIRST_SEQ = 1_000_000

TIMES = [
    at(seconds)
    for seconds in (
        -8 * SECONDS_PER_DAY,
        -SECONDS_PER_DAY - 0.000001,
        -SECONDS_PER_DAY,
        -0.001,
        0,
        1,
        3,
        4.5,
        3 * SECONDS_PER_DAY,
        5 * SECONDS_PER_DAY,
        5.9 * SECONDS_PER_DAY,
    )
]
BLANKS = [None, "", " ", "\t\N{EM SPACE}\n"]
SHOP_WORDS = [
    "бан",
    " БАН\xa0",
    "rod",
    "hot rod",
    "Hot  Rod",
    "c++",
    "#tag",
    "a.b",
    "f(x)",
    "++",
    "na na",
    r"\e\q",
]
CHAT_WORDS = ["бан", "АНА", "ab", "abc", "bcd", "*d", "a b", "$1", "🙂", "aa"]
NEAR_MISS_WORDS = [
    "банан",
    "бан_x",
    "бан-x",
    "бан²",
    "бан\N{COMBINING ACUTE ACCENT}",
    "𝐀бан",
    "x#tag",
    "c++x",
    "a++b",
    "axb",
]
CLIENTS = [
    "123",
    " 123 ",
    "1000",
    "Ann",
    "ann",
    "ё",
    "𝐀",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    *BLANKS,
]
USERS = ["ann", "Ann", "bob", "", None]
CATEGORIES = ["Быт", "быт", " Быт ", "Toys", "", None]
NAMES = [
    "Red Lamp",
    "red lamp, XL",
    "Лампа 2",
    "🙂",
    "",
    None,
    *(f"Lamp {i}" for i in range(12)),
]
KEYWORDS = [
    "hot",
    "HOT",
    " rod ",
    "t r",
    "hot rod",
    "ан",
    ".",
    "%",
    "na na na",
    "a-very-long-hyphenated-keyword",
    *BLANKS,
]

MALFORMED_VALUES = [
    *(
        None,
        b"",
        b" ",
        b"\xff{}",
        b"\xf0\x9f\x99",
        b"\xed\xa0\x80",
        b'{"id": 1',
        b'{"id": 1} x',
        b"1 2",
        b"1,2",
        b"1]",
    ),
    *(
        b"NaN",
        b"{'id': 1}",
        b"[1,]",
        b"01",
        b"\xef\xbb\xbf{}",
        b'"a\tb"',
        ("я" * 600).encode(),
    ),
]
JSON_VALUES = [
    *(
        b" null ",
        b"true",
        b"-1.5e3",
        b'"text"',
        b"\n[1]",
        b"{}",
        b'{"id": 7.0}',
        b'{"id": 7.5}',
        b'{"id": 1e2}',
    ),
    *(
        b'{"id": "7"}',
        b'{"id": null, "name": null}',
        b'{"ID": 1, "name": 2}',
        b'{"id": "x", "id": 1}',
    ),
    *(
        b'{"id": 99999999999999999999}',
        b'{"name": "N", "category": 5, "price": 3, "tags": [1, "a"]}',
    ),
    *(
        b'{"category": "Toys", "word_search": "Toys", "id_client": 1}',
        b'{"product_name": "P", "product_id": "9"}',
    ),
]
TIMESTAMP_STRINGS = [
    *(
        "2025-01-02T03:04:05",
        "2025-01-02 03:04:05.1234567Z",
        "2025-01-02T03:04:05.5-03:30",
        "20250102T030405",
    ),
    *(
        "2025-01-02T03:04",
        "1969-12-31T23:59:59.9995",
        "2025-01-02",
        "2025-01",
        "2025-02-30T00:00:00",
        "",
        "soon",
    ),
    *("2025-01-02T25:00:00", "2025-01-02T03:04:05+23:00", " 2025-01-02T03:04:05Z "),
]

# Raw JSON strings, to preserve the exact formatting of each number. None omits the field.
NUMBERS = [
    *(
        None,
        "null",
        "true",
        "false",
        "3",
        "-3.9",
        "2.0",
        "1e2",
        "3000000000",
        "99999999999999999999",
        "[1]",
        "{}",
    ),
    *(
        '"3"',
        '" +3 "',
        '"3.9"',
        '"1e2"',
        '".5"',
        '"1,5"',
        '""',
        '"NaN"',
        '"1d"',
        '"99999999999999999999"',
        '"٣"',
    ),
]
PRODUCT_FIELD_VALUES = {
    "product_id": [
        '"p1"',
        '""',
        "7",
        "-7",
        "7.0",
        "99999999999999999999",
        "true",
        "null",
        None,
    ],
    "name": ['"Лампа \\"A\\""', "5", "null", None],
    "description": ['"fine"', '"a hot rod"', '"БАН!"', '""', "5", "null", None],
    "category": ['"Toys"', "[]", None],
    "created_at": [
        *NUMBERS,
        "1696161600.5",
        '"1696161600.123"',
        '"1696161600000.9"',
        "10000000000",
        '"."',
        '"5."',
    ],
    "updated_at": [*map(json.dumps, TIMESTAMP_STRINGS), "-9999999999999999"],
    "tags": [
        '"a, b"',
        '""',
        '["c++", " X "]',
        '[null, 1, 2.0, true, {"b": 1, "a": [2]}]',
        "[]",
        "7",
        "null",
        "{}",
        None,
    ],
    "images": [
        '[{"url": "u", "alt": "a"}, {"url": 1}, "u", null]',
        "[]",
        '{"url": "u"}',
        "null",
        None,
    ],
    "specifications": [
        '{"b": " x", "a": null, "B": 1}',
        '{"weight": 1.0, "z": {"y": 1, "x": 2}}',
        "{}",
        '"x"',
        "null",
        None,
    ],
    "extra": ['{"kept": [1, null]}', None],
}


def copy_with_edge_cases(source: Tables, target: Tables) -> Tables:
    """Copy the sample tables from ``source`` to ``target``, appending a file of edge-case rows to each."""
    builders = (
        *(
            word_updates,
            word_commands,
            product_events,
            search_requests,
            api_requests,
            chat_messages,
            block_events,
        ),
        *(dropped_files, topic_records, cdc_records, bean_samples, exporter_rules),
    )
    for builder in builders:
        target.add(builder.__name__, source.rows(builder.__name__))
        target.add(builder.__name__, builder(Random(builder.__name__)))
    sales_tables = {
        "customer": [
            {"c_custkey": -1, "c_name": ' "Ё"\n', "c_acctbal": float("nan")},
            {"c_custkey": -2},
        ],
        "orders": [{"o_orderkey": -1, "o_totalprice": float("-inf")}],
    }
    for name, rows in sales_tables.items():
        target.add(name, source.arrow(name))
        target.add(name, pa.Table.from_pylist(rows, source.arrow(name).schema))
    return target


def generate_events(random: Random, count: int, **choices) -> list[dict]:
    """Generate events, sampling each column from a list or calling its factory function."""
    choices = {"ts": TIMES, **choices}
    rows = (
        {
            name: spec() if callable(spec) else random.choice(spec)
            for name, spec in choices.items()
        }
        for _ in range(count)
    )
    return events(rows, FIRST_SEQ)


def random_list(random: Random, items: list, max_length: int) -> list | None:
    return (
        None
        if random.random() < 0.1
        else random.choices(items, k=random.randint(0, max_length))
    )


def random_sentence(
    random: Random, words: list[str], separators: list[str]
) -> str | None:
    sampled = random_list(random, words, 4)
    return (
        None
        if sampled is None
        else "".join(word + random.choice(separators) for word in sampled)
    )


def word_updates(random: Random) -> list[dict]:
    shop = generate_events(
        random,
        90,
        word_list=["shop"],
        action=["ADD"] * 3 + ["REMOVE", "add", None],
        word=SHOP_WORDS + BLANKS,
    )
    chat = generate_events(
        random,
        70,
        word_list=["chat"] * 9 + ["x"],
        action=["add"] * 3 + ["remove", "ADD"],
        word=CHAT_WORDS,
    )
    return [
        {**row, "seq": seq, "source": random.choice(["api", None])}
        for seq, row in enumerate(shop + chat, FIRST_SEQ)
    ]


def word_commands(random: Random) -> list[dict]:
    words = ["бан", " БАН", "rod", "new", "NEW", "other", *BLANKS]
    return generate_events(
        random,
        150,
        command=["add", "remove", "check", "bulk-add"] * 3 + ["clear", "ADD"],
        word=words,
        words=lambda: random_list(random, words, 5),
        confirm=[True, False, None],
        request_id=["r", None],
    )


def product_events(random: Random) -> list[dict]:
    words = [
        *SHOP_WORDS,
        *NEAR_MISS_WORDS * 3,
        "NA NA NA",
        "a-very-long-hyphenated-keyword!",
        "a-very-long-hyphen",
    ]
    rows = generate_events(
        random,
        200,
        product_id=["p1", "p2", "P1", "", None],
        store_id=["s1", "s2", None],
        name=NAMES,
        category=CATEGORIES,
        description=lambda: random_sentence(random, words, [" ", " ", ", ", "\n", ""]),
        tags=lambda: random_list(random, words + BLANKS * 3, 3),
        price=[None, {"amount": float("nan")}, {"amount": 1.5, "currency": "RUB"}],
        stock=[None, {"available": 2**31 - 1}, {"available": 1, "reserved": 2}],
        brand=["B", None],
        updated_at=[None, 1, 2],
    )
    unique_category_rows = [
        {"category": "Nameless", "description": ""},
        {"category": "Rejected", "name": "Gone"},
    ]
    return rows + events(
        ({**row, "ts": TIMES[0]} for row in unique_category_rows), 2 * FIRST_SEQ
    )


def search_requests(random: Random) -> list[dict]:
    terms = [
        *CATEGORIES,
        *BLANKS,
        "TOYS",
        "Nameless",
        "Rejected",
        "lamp RED red",
        "лампа-2",
        "?!",
        "lamp",
    ]
    return generate_events(random, 200, id_client=CLIENTS, word_search=terms)


def api_requests(random: Random) -> list[dict]:
    return generate_events(
        random,
        200,
        endpoint=[
            "/search",
            "/search",
            "/recommendations",
            "/recommendations",
            "/health",
            "/Search",
        ],
        body_client_id=CLIENTS + [None] * 6,
        query_client_id=["123", "", None, None],
        header_client_id=["anon", " ", None, None],
        search_words=lambda: random_list(random, KEYWORDS + ["я" * 70], 4),
        max_messages=[None, None, 0, 1, 3, 100, 101],
        read_all=[True, False, None],
    )


def chat_messages(random: Random) -> list[dict]:
    words = [*CHAT_WORDS, "ABCD", "БАНАН", "aaa", "abd", "x"]
    return generate_events(
        random,
        200,
        message_id=["m", "", None],
        sender=USERS,
        receiver=USERS,
        content=lambda: random_sentence(random, words, [" ", ""]),
        sent_at=["noon", None],
    )


def block_events(random: Random) -> list[dict]:
    return generate_events(
        random,
        200,
        user_id=USERS,
        blocked_user_id=USERS,
        action=["block", "unblock"] * 3 + ["BLOCK", None],
    )


def dropped_files(random: Random) -> list[dict]:
    def random_json_object(field_choices: dict[str, list]) -> str:
        sampled = (
            (name, random.choice(values)) for name, values in field_choices.items()
        )
        return (
            "{"
            + ", ".join(
                f'"{name}": {value}' for name, value in sampled if value is not None
            )
            + "}"
        )

    def random_product_json() -> str:
        price = random_json_object(
            {
                "amount": NUMBERS,
                "currency": ['"rub"', "5", "null", None],
                "vat": ["20", None],
            }
        )
        stock = random_json_object({"available": NUMBERS, "reserved": NUMBERS})
        scalar = random.choice(NUMBERS)
        return random_json_object(
            {**PRODUCT_FIELD_VALUES, "price": [price, scalar], "stock": [stock, scalar]}
        )

    people_csv = (
        'id,name,age,email\r\n1,"a\r\nb",3,"x,y"\r\n\r\n 2 , Ё ,,e \r\n3,a\n4,a,1,e,f\n\n5,"",+1,""\n6,a,1,e,\n'
        '7,"say ""hi""",1,\r\n,,,\n8,a,3000000000,e\n9.0,a,1,e\n-10,null,0,\\e\n-10,null,0,\\e\n#11,a,1,e\n12,a,1,e'
    )
    contents = {
        "shop/odd.json": "["
        + ",\n".join(random_product_json() for _ in range(250))
        + "]",
        "shop/ё +%41 [1].json.json": random_product_json(),
        "shop/empty.json": " [ ] ",
        "shop/blank.json": "\n",
        "shop/two.json": "{} {}",
        "shop/mixed.json": '[{}, "{}"]',
        "shop/hole.json": "[{}, null]",
        "shop/scalar.json": "7",
        "shop/a_processed_b.json": "{}",
        "shop/upper.JSON": "{}",
        "shop/deep/inner.json": "{}",
        "shopping/other.json": "{}",
        "people/ё +%41.csv": people_csv,
        "people/header.csv": "id,name,age,email",
        "people/deep/inner.csv": people_csv,
        "people/notes.txt": people_csv,
    }
    return [
        {"file_path": path, "modified_at": at(4.5), "content": content}
        for path, content in contents.items()
    ]


def topic_records(random: Random) -> list[dict]:
    valid_frame = encode_search_frame("ё", ["a", "", "a"], -5)
    block = avro_string("x") + avro_string("y")
    multi_block_frame = (
        valid_frame[:5]
        + avro_string("c")
        + encode_avro_long(-2)
        + encode_avro_long(len(block))
        + block
        + encode_avro_long(2)
        + block
        + b"\0\2"
    )
    frames = [
        valid_frame,
        multi_block_frame,
        valid_frame + b"\0",
        valid_frame[:-1],
        valid_frame[:5],
        valid_frame[:4],
        b"\0\xff\xff\xff\xfe" + valid_frame[5:],
    ]
    frames += [
        encode_search_frame("", [], 2**63 - 1),
        valid_frame[:5] + b"\2\xff\0\0",
        valid_frame[:5] + b"\0" + encode_avro_long(2**40),
    ]
    requests = [
        json.dumps(
            {"id": request_id, "content": content, "timestamp": timestamp}
        ).encode()
        for request_id, content in (
            (1, "fine"),
            (2**63 - 1, "TERRORS"),
            (2**63, ""),
            (1.0, ""),
            (1, None),
        )
        for timestamp in TIMESTAMP_STRINGS
    ]
    values_by_topic = {
        "client-searches": frames * 3,
        "requests": requests,
        "client-recommendations": JSON_VALUES * 20,
    }
    rows = []
    for topic in (
        *values_by_topic,
        "test-topic",
        "shop-clear",
        "Shop-Clear",
        "__odd",
        "007",
    ):
        values = MALFORMED_VALUES + JSON_VALUES + values_by_topic.get(topic, [])
        offsets = random.sample(range(2**40 - 200, 2**40 + 200), len(values))
        rows += [
            {
                "topic": topic,
                "partition_id": random.choice([0, 7]),
                "record_offset": offset,
                "ts": random.choice([*TIMES, None, at(-1_735_689_600)]),
                "ts_type": random.choice([0, 1, 2, -1]),
                "record_key": random.choice(
                    [b"123"] * 5 + ["ё".encode(), b"\xff", b"", None]
                ),
                "record_value": value,
            }
            for offset, value in zip(offsets, values)
        ]
    return rows + random.sample(rows, 100)


def cdc_records(random: Random) -> list[dict]:
    def random_row_image() -> dict | None:
        field_choices = {
            "name": ["N", 5],
            "user_id": [1, 777, None],
            "product_name": ["P", "p", None],
            "quantity": [1, 2**31, "1"],
        }
        sampled = {
            name: random.choice(values) for name, values in field_choices.items()
        }
        row_id = random.choice([*range(900, 912), 2**62, "1", 1.0])
        return random.choice(
            [{"id": row_id, "order_date": 1, "created_at": -1, **sampled}] * 8
            + [None, 7]
        )

    def random_record_value() -> str | None:
        op = random.choice([*"ccuurd" * 3, "t", "C", 5])
        lsn = random.choice(
            [2**40 + random.randrange(6 if op == "t" else 20)] * 9 + [None]
        )
        source = {
            "table": random.choice(["orders", 1]),
            "lsn": lsn,
            "ts_ms": random.choice([5, 9, None]),
        }
        envelope = {
            "before": random_row_image(),
            "after": random_row_image(),
            "source": source,
            "op": op,
            "ts_ms": 7,
        }
        edge_cases = [
            {"schema": None, "payload": None},
            {"payload": envelope},
            {"id": 3, "__deleted": "true"},
            [],
            {"__deleted": True},
        ]
        serialized = [
            json.dumps(item)
            for item in [envelope, {"schema": None, "payload": envelope}] * 20
            + edge_cases
        ]
        return random.choice(
            [*serialized, None, "", serialized[0][:-1], serialized[0] + "}"]
        )

    rows = [
        {
            "topic": f"customers.public.{random.choice(['users', 'orders'])}",
            "partition_id": random.randrange(2),
            "record_offset": offset,
            "ts": random.choice(TIMES),
            "record_key": random.choice(['{"id":1}', None]),
            "record_value": random_record_value(),
        }
        for offset in random.sample(range(FIRST_SEQ, 2 * FIRST_SEQ), 500)
    ]
    return rows + random.sample(rows, 50)


def bean_samples(random: Random) -> list[dict]:
    def make_sample(
        seconds: float,
        bean: str,
        reading: float | None,
        job: str = "broker",
        cluster: str = "odd",
    ) -> dict:
        target_labels = {
            "cluster_name": cluster,
            "instance": random.choice("ab"),
            "job": job,
        }
        return {"ts": at(seconds), **target_labels, "bean": bean, "reading": reading}

    readings = [1.0] * 12 + [2.5, 0.0, -1.0, None, float("nan"), float("inf")]
    counter_bean = "broker.server<type=Traffic, name=In, topic=$2><>Count"
    beans = [UNDER_REPLICATION_BEAN] * 6 + [
        counter_bean,
        "odd<Ünï..code_, >",
        "odd<a.b",
    ]
    rows = [
        make_sample(
            random.randrange(400) * 7.5, random.choice(beans), random.choice(readings)
        )
        for _ in range(700)
    ]
    rows += [
        make_sample(step * 15, UNDER_REPLICATION_BEAN, 1.0 + step, cluster="long")
        for step in range(500)
    ]
    status_beans = [
        f"link.task<connector=c, task=01><>status: {status}"
        for status in ("running", "failed", "Paused")
    ]
    rows += [
        make_sample(
            random.randrange(60) * 60, random.choice(status_beans), None, job="connect"
        )
        for _ in range(80)
    ]
    rows += [
        make_sample(seconds, "x", None, cluster="quiet") | {"instance": "a"}
        for seconds in (0, 60, 120.000001)
    ]
    return rows + random.sample(rows, 50)


def exporter_rules(random: Random) -> list[dict]:
    labels = [
        ("Z z", "$1"),
        ("$2", "x"),
        ("a", "$9"),
        (None, "x"),
        ("b", None),
        ("cost", "$0 $ $10"),
    ]
    return [
        {
            "rule_id": -3,
            "job": "broker",
            "bean_pattern": "broker(",
            "name_template": "invalid",
        },
        {
            "rule_id": -2,
            "job": "other",
            "bean_pattern": "",
            "name_template": "other_job",
        },
        {
            "rule_id": -1,
            "job": "broker",
            "bean_pattern": "odd<([^,]*)(x)?",
            "name_template": "Odd:$1_$2_$7",
            "labels": [
                {"label_name": name, "label_value": value} for name, value in labels
            ]
            + [None],
            "metric_type": "GAUGE",
            "value_factor": random.choice([0.5, 2.0]),
        },
    ]
