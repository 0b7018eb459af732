"""Tests for banned-word matching and lists that are updated while a job runs. Chat messages are synthetic."""

from random import Random

import pytest

from stallflow.operators import chat, moderation
from stallflow.operators.ban_list import BanList
from stallflow.operators.word_lists import get_current_words
from stallflow.plans import chat as chat_jobs
from stallflow.plans import moderation as moderation_jobs
from stallflow.plans import word_lists as word_list_jobs
from stallflow.sources.tables import make_table_loader, read_table, read_table_stream
from stallflow.sources.topics import with_json_fields
from stallflow.streaming.moderation import ProductFilter
from tests.brute_force import moderation as model
from tests.support import (
    assert_same_rows,
    at,
    events,
    frame,
    collect_rows,
    collect_values,
)


def make_add_commands(word_list, words):
    return [
        {
            "word_list": word_list,
            "action": "ADD" if word_list == "shop" else "add",
            "word": word,
        }
        for word in words
    ]


def make_ban_list(spark, word_list, words):
    return BanList.current(
        frame(spark, "word_updates", events(make_add_commands(word_list, words))),
        word_list,
    )


def test_masks_only_whole_words_in_descriptions(spark):
    cases = [
        ("БАН бан", 2, "*** ***"),
        ("банан", 0, "банан"),
        ("бан_x бан-x", 1, "бан_x ***-x"),
        ("бан² 𝐀бан 🙂бан", 1, "бан² 𝐀бан 🙂***"),
        ("hot rod", 2, "*******"),
        ("hot  rod", 1, "hot  ***"),
        ("c++ and c++x", 1, "c++ and ***x"),
        ("na na na", 1, "***** na"),
        ("ΟΔΟΣ οδοσ", 2, "**** ****"),
        ("x " * 20_000 + "rod", 1, "x " * 20_000 + "***"),
    ]
    products = frame(
        spark, "product_events", events({"description": text} for text, _, _ in cases)
    )
    masked = moderation.mask_banned_words(
        products,
        make_ban_list(spark, "shop", ["бан", "rod", "hot rod", "c++", "na na", "ΟΔΟΣ"]),
    )
    result = masked.withColumn("count", moderation.text_count())
    assert (
        collect_values(result, "description", "count", "filtered_description") == cases
    )


def test_exact_tag_match_is_reported_but_not_masked(spark):
    products = frame(
        spark, "product_events", events([{"tags": [" C++ ", None, "a Rod"]}])
    )
    masked = moderation.mask_banned_words(
        products, make_ban_list(spark, "shop", ["rod", "c++"])
    ).withColumn("words", moderation.banned_words_in_tags())
    assert collect_values(masked, "words", "filtered_tags") == [
        (["c++", "rod"], [" C++ ", None, "a ***"])
    ]


def test_empty_ban_list_allows_all_products_with_description(spark):
    products = frame(
        spark,
        "product_events",
        events([{"description": "anything"}, {"description": ""}, {}]),
    )
    assert collect_values(
        moderation.filter_allowed_products(products, make_ban_list(spark, "shop", [])),
        "seq",
    ) == [1, 2]


def test_moderation_of_random_unicode_text_matches_python_reference(spark, either_size):
    rng = Random(4)
    alphabet = "aAбБσςΣſsιΙİi𐐀𐐨²_ *+.\\\N{COMBINING ACUTE ACCENT}"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(1500)]
    random_words = (
        "".join(rng.choices(alphabet, k=rng.randint(1, 3))).strip().lower()
        for _ in range(80)
    )
    words = model.distinct([word for word in random_words if word])
    longest_first = sorted(words, key=lambda word: -len(word))

    products = frame(
        spark, "product_events", events({"description": text} for text in texts)
    )
    scanned = moderation.scan_descriptions(
        products, make_ban_list(spark, "shop", words)
    )
    expected_matches = [model.find_text_matches(text, longest_first) for text in texts]
    assert collect_values(scanned, "profanity_count", "banned_words_found") == [
        (len(matches), model.distinct(matches)) for matches in expected_matches
    ]

    messages = frame(
        spark, "chat_messages", events({"content": text} for text in texts)
    )
    censored = chat.censor_messages(messages, make_ban_list(spark, "chat", words))
    assert collect_values(censored, "filtered_content", "was_filtered") == [
        model.censor_message(text, longest_first) for text in texts
    ]


def test_running_product_filter_applies_new_words_and_reports_rejections(
    spark, inbox, workspace
):
    inbox.add("word_updates", [])
    inbox.add(
        "product_events",
        events(
            [{"product_id": "early", "description": "a rod"}, {"product_id": "bare"}]
        ),
    )
    product_filter = ProductFilter(
        workspace, make_table_loader(spark, inbox.path, "word_updates")
    )
    query = product_filter.start(
        read_table_stream(spark, inbox.path, "product_events"), every_seconds=0
    )
    try:
        query.processAllAvailable()
        inbox.add(
            "word_updates", events(make_add_commands("shop", ["rod"]), first_seq=10)
        )
        second_batch = [
            {"product_id": "new", "description": "a rod"},
            {"product_id": "late", "description": "a rod", "ts": at(9)},
        ]
        inbox.add("product_events", events(second_batch, first_seq=10))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        workspace.topics.read("shop-clear").select("record_key"),
        [(b"early",), (b"late",)],
    )
    reasons = collect_values(
        product_filter.rejected.read(), "product_id", "banned_words_found", "error"
    )
    assert reasons == [("bare", [], "missing_description"), ("new", ["rod"], None)]


@pytest.mark.parametrize("drop_blocked", [False, True])
def test_chat_moderation_applies_word_ban_block_and_unblock(spark, inbox, drop_blocked):
    contents = {0: "грубость", 10: "Какая ГРУБОСТЬ!", 20: "ты тут?", 30: "hello"}
    messages = (
        {"ts": at(time), "sender": "ann", "receiver": "bob", "content": text}
        for time, text in contents.items()
    )
    block_events = (
        {"ts": at(time), "user_id": "bob", "blocked_user_id": "ann", "action": action}
        for time, action in ((20, "block"), (30, "unblock"))
    )
    inbox.add("chat_messages", events(messages))
    inbox.add("block_events", events(block_events))
    inbox.add(
        "word_updates", events(make_add_commands("chat", ["грубость"]), first_seq=10)
    )
    result = chat_jobs.chat_moderation_stream(
        spark, inbox.path, drop_blocked=drop_blocked
    )
    assert collect_values(
        result, "filtered_content", "was_blocked", "was_filtered"
    ) == [
        ("грубость", False, False),
        ("Какая ********!", False, True),
        *([] if drop_blocked else [("[BLOCKED]", True, False)]),
        ("hello", False, False),
    ]


def test_remoderation_keeps_products_allowed_by_current_ban_list(
    spark, tables, workspace
):
    moderation_jobs.catalog_remoderation(spark, tables.path, workspace)
    assert_same_rows(
        workspace.load("clean_products").select("seq"),
        [(row["seq"],) for row in model.allowed_products(tables)],
    )


def test_replay_writes_one_update_per_changed_word_and_final_list(
    spark, tables, workspace
):
    word_list_jobs.word_command_replay(spark, tables.path, workspace)
    _, updates, (*_, banned_words) = model.replay_word_commands(tables)
    published = with_json_fields(
        workspace.topics.read("ban-words"),
        "action string, word string, source string, request_id string, command long",
    )
    assert_same_rows(
        published.filter("request_id IS NOT NULL").select(
            "action", "word", "source", "command"
        ),
        updates,
    )
    last_actions = dict(
        collect_values(published, "word", "action", order_by="record_offset")
    )
    assert last_actions == {word: action for action, word, *_ in updates}
    assert_same_rows(workspace.load("banned_words").select("word"), zip(banned_words))


def test_clear_requires_confirmation_and_preserves_chat_list(spark, tables, workspace):
    for target in (workspace, None):
        with pytest.raises(ValueError, match="confirmed"):
            word_list_jobs.word_list_clear(spark, tables.path, target)
    removals = collect_rows(
        word_list_jobs.word_list_clear(spark, tables.path, workspace, confirm=True)
    )
    before = read_table(spark, tables.path, "word_updates")
    after = workspace.load("word_updates")
    assert len({row["request_id"] for row in removals} - {None}) == 1
    assert after.select("seq").distinct().count() == before.count() + len(removals)
    assert get_current_words(after, "shop").isEmpty()
    assert_same_rows(
        get_current_words(after, "chat"), get_current_words(before, "chat")
    )
