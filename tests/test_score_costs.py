"""Tests that scores are aggregated within the join tasks, with no extra shuffle. Searches and products are synthetic."""

from collections import Counter, defaultdict
from itertools import product

from stallflow.operators import intake, recommendations
from stallflow.operators.skew import TASK_COLUMN, join_in_bands
from tests.support import assert_same_rows, frame, collect_rows

SEARCHES = [
    *[("ann", ["Lamp", "lamp", "red", "a"])] * 2,
    (None, ["lamp", None, "oak"]),
    ("bo", ["nothing"]),
    ("cy", []),
    ("di", None),
    *((f"client {i}", ["desk", "OAK"]) for i in range(40)),
]
PRODUCTS = [
    *[(1, "lamp", "A red lamp", ["lamp", None])] * 2,
    (2, None, None, ["red lamp", "red"]),
    (3, None, "lamp", [""]),
    (4, "", "red", ["a"]),
    (5, "untagged", "lamp", []),
    (6, "untagged", "lamp", None),
    (7, "desk", "oak desk", ["oak"]),
    *((seq, f"lamp {seq}", "lamp", ["red"]) for seq in range(8, 40)),
]


def compute_scores(spark, searches, products):
    accepted = intake.get_accepted_keyword_records(
        frame(spark, "client_id string, search_words array<string>", searches)
    )
    schema = "seq bigint, name string, description string, tags array<string>"
    return recommendations.scores(
        recommendations.word_counts(accepted), frame(spark, schema, products)
    )


def test_scores_handle_null_duplicate_and_empty_rows(spark, either_size):
    match_counts = defaultdict(Counter)
    for (client, words), (_, name, description, tags) in product(SEARCHES, PRODUCTS):
        for word, tag in product(filter(None, words or []), tags or []):
            if any(word.lower() in (text or "").lower() for text in (tag, description)):
                match_counts[client, name][word] += 1
    expected = [
        (*pair, counts.total(), *zip(*sorted(counts.items())))
        for pair, counts in match_counts.items()
    ]
    assert_same_rows(compute_scores(spark, SEARCHES, PRODUCTS), expected)


def test_unmatched_searches_produce_no_scores(spark, as_if_huge):
    assert_same_rows(compute_scores(spark, [("bo", ["nothing"])], PRODUCTS), [])


def test_matches_are_not_shuffled_after_join(spark, as_if_huge):
    plan = (
        compute_scores(spark, SEARCHES, PRODUCTS)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    after_join, _, join_inputs = plan.partition("SortMergeJoin")
    assert "Exchange" not in after_join and join_inputs.count("Exchange") == 2


def test_skewed_band_is_split_and_each_id_stays_in_one_task(spark, as_if_huge):
    left = [(key, 3, left_id) for key in "xy" for left_id in (None, *range(400))] + [
        ("x", 4, -1)
    ]
    right = [("x", 3, 1), ("x", 3, 2), ("y", 3, 1), ("x", 4, 3), ("z", 5, 4)]
    join_inputs = frame(spark, "key string, band int, a int", left), frame(
        spark, "key string, band int, b int", right
    )
    joined = collect_rows(join_in_bands(*join_inputs, "key", "band", "a", tasks=16))
    expected = [
        (*left_row, right_row[2])
        for left_row, right_row in product(left, right)
        if left_row[:2] == right_row[:2]
    ]
    assert_same_rows(
        [(row["key"], row["band"], row["a"], row["b"]) for row in joined], expected
    )
    assert max(Counter(row[TASK_COLUMN] for row in joined).values()) < len(joined) / 4
    assert len({(row["a"], row[TASK_COLUMN]) for row in joined}) == len(
        {row["a"] for row in joined}
    )
