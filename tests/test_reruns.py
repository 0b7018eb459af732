"""Tests that rerunning a job in the same workspace gives correct results after its input changes."""

from unittest.mock import patch

from stallflow.operators import recommendations
from stallflow.sources.topics import with_json_fields
from tests.expected import JOBS, assert_job_result
from tests.support import assert_same_rows, at, events, power_cut, collect_values

LAMP_PRODUCT = {
    "name": "Lamp",
    "description": "warm light",
    "tags": ["home"],
    "category": "Home",
    "store_id": "s",
}


def make_search_request(*words: str) -> dict:
    return {"endpoint": "/search", "body_client_id": "ann", "search_words": list(words)}


def read_published_updates(workspace, topic: str) -> list[tuple[str, str]]:
    log = with_json_fields(workspace.topics.read(topic), "action string, word string")
    return collect_values(log, "action", "word", order_by="ts")


def test_late_products_with_lower_seq_are_ingested(spark, inbox, workspace):
    for run, seqs in enumerate([(10, 100_000), (5,)]):
        inbox.add(
            "product_events",
            [
                {**LAMP_PRODUCT, "seq": seq, "product_id": str(seq), "ts": at(0)}
                for seq in seqs
            ],
        )
        inbox.add(
            "search_requests",
            events([{"id_client": "ann", "word_search": "Home", "ts": at(9000)}], run),
        )
        feed = JOBS["search_feed_stream"](spark, inbox.path, workspace)
        catalog = JOBS["catalog_upsert"](spark, inbox.path, workspace)
    assert collect_values(feed, "total_products") == [2, 3]
    assert collect_values(catalog, "seq") == [5, 10, 100_000]


def test_product_banned_after_ingestion_is_no_longer_recommended(
    spark, inbox, workspace
):
    inbox.add(
        "product_events",
        events(
            [
                LAMP_PRODUCT,
                {**LAMP_PRODUCT, "name": "Torch", "description": "cold light"},
            ]
        ),
    )
    inbox.add("api_requests", events([make_search_request("light")]))
    inbox.add("word_updates", [])
    assert JOBS["lake_recommender"](spark, inbox.path, workspace).count() == 2
    inbox.add(
        "word_updates", events([{"word_list": "shop", "action": "ADD", "word": "warm"}])
    )
    assert_same_rows(
        JOBS["lake_recommender"](spark, inbox.path, workspace).select("product_name"),
        [("Torch",)],
    )


def test_streaming_recommendations_run_keyword_matching_only_for_new_words_or_products(
    spark, inbox, workspace
):
    inbox.add("product_events", events([LAMP_PRODUCT]))
    call_counts = []
    for run in range(3):
        if run == 2:
            inbox.add("product_events", events([{**LAMP_PRODUCT, "name": "Torch"}], 0))
        inbox.add("api_requests", events([make_search_request("light")], run))
        with patch.object(
            recommendations, "keyword_matches", wraps=recommendations.keyword_matches
        ) as search_spy:
            result = JOBS["recommendations_stream"](spark, inbox.path, workspace)
        call_counts.append(search_spy.call_count)
    assert call_counts == [1, 0, 1]
    assert_job_result("recommendations_stream", result, inbox)


def test_word_updates_are_published_once(spark, inbox, workspace):
    inbox.add(
        "word_updates", events([{"word_list": "chat", "action": "add", "word": "z"}])
    )
    for seq, word in enumerate("ba"):
        inbox.add("word_commands", events([{"command": "add", "word": word}], seq))
        for name in ("word_command_replay", "chat_word_commands"):
            JOBS[name](spark, inbox.path, workspace)
    assert read_published_updates(workspace, "ban-words") == [
        ("ADD", "b"),
        ("ADD", "a"),
    ]
    assert read_published_updates(workspace, "ban-word-updates") == [
        ("add", "b"),
        ("add", "a"),
    ]
    assert collect_values(
        workspace.load("chat_words"), "word", order_by="position"
    ) == ["z", "b", "a"]


def test_word_ban_propagates_to_product_filter_after_restart(spark, inbox, workspace):
    for table in ("word_updates", "word_commands"):
        inbox.add(table, [])
    inbox.add("product_events", events([LAMP_PRODUCT]))
    JOBS["word_commands_to_gate"](spark, inbox.path, workspace)
    inbox.add("word_commands", events([{"command": "add", "word": " Warm"}], 2))
    inbox.add("product_events", events([LAMP_PRODUCT], 3))
    with power_cut(after_writes=2):
        JOBS["word_commands_to_gate"](spark, inbox.path, workspace)
    result = JOBS["word_commands_to_gate"](spark, inbox.path, workspace)
    assert_same_rows(
        result, [(1, None, "clean", [], 0, None), (3, None, "filtered", ["warm"], 1, 2)]
    )
    assert read_published_updates(workspace, "ban-words") == [("ADD", "warm")]
    assert workspace.topics.read("shop-clear").count() == 1
