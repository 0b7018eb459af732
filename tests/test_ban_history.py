"""Tests for product moderation when words are repeatedly added to and removed from the ban list."""

from unittest.mock import patch

from stallflow.operators import ban_list, moderation
from stallflow.operators.ban_list import BanList
from tests.support import assert_same_rows, at, events, frame


def test_repeatedly_banned_word_is_searched_once(spark):
    word_actions = [("rod", action) for action in ("ADD", "REMOVE") * 2100] + [
        ("rod", "ADD"),
        ("hot rod", "ADD"),
    ]
    updates = events(
        {"word_list": "shop", "word": word, "action": action}
        for word, action in word_actions
    )
    banned_by_time = {
        0: [],
        1: ["rod"],
        1.5: ["rod"],
        2: [],
        4199: ["rod"],
        4200: [],
        4201: ["rod"],
        9000: ["hot rod", "rod"],
    }
    products = [
        {"seq": seq, "ts": at(time), "description": "A hot rod"}
        for time in banned_by_time
        for seq in (1, 1, None)
    ]
    products.append({"seq": 1, "ts": at(1), "description": "A product"})

    ban_history = BanList.over_time(frame(spark, "word_updates", updates))
    with patch.object(
        ban_list, "with_occurrences", wraps=ban_list.with_occurrences
    ) as search_spy:
        classified_df = moderation.classify_products(
            frame(spark, "product_events", products), ban_history
        )
    expected = [(at(time), words) for time, words in banned_by_time.items()] * 3 + [
        (at(1), [])
    ]
    assert_same_rows(classified_df.select("ts", "hits.word"), expected)
    assert_same_rows(
        search_spy.call_args.args[2].select("word"), [("rod",), ("hot rod",)]
    )
