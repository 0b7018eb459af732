"""Reference implementations for banned word lists, product moderation and chat moderation."""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime
from functools import cache

from tests.brute_force.formats import sort_events, strip
from tests.support import Tables


class WordListHistory:
    """Snapshots of a banned word list after each update, with words sorted longest first."""

    def __init__(self, tables: Tables, name: str):
        add_action, remove_action = (
            ("ADD", "REMOVE") if name == "shop" else ("add", "remove")
        )
        words, self.times, self.states = [], [], [[]]
        for update in sort_events(
            [row for row in tables.rows("word_updates") if row["word_list"] == name]
        ):
            word = strip(update["word"]).lower()
            if word and update["action"] == add_action and word not in words:
                words.append(word)
            if update["action"] == remove_action and word in words:
                words.remove(word)
            self.times.append(update["ts"])
            self.states.append(sorted(words, key=lambda entry: -len(entry)))
        self.now = self.states[-1]

    def at(self, ts: datetime) -> list[str]:
        return self.states[bisect_right(self.times, ts)]


@cache
def pattern(word: str, whole: bool = True) -> re.Pattern:
    boundary = r"\b" if whole else ""
    return re.compile(boundary + re.escape(word) + boundary, re.IGNORECASE)


def find_text_matches(text: str | None, words: list[str]) -> list[str]:
    return [word for word in words for _ in pattern(word).findall(text or "")]


def tag_hits(tags: list | None, words: list[str]) -> list[str]:
    normalized_tags = [strip(tag).lower() for tag in tags or []]
    return [
        match
        for tag in normalized_tags
        for word in words
        if word in tag
        for match in ([word] if tag == word else find_text_matches(tag, [word]))
    ]


def distinct(items: list) -> list:
    return list(dict.fromkeys(items))


def mask_words(text: str | None, words: list[str], whole: bool = True) -> str | None:
    for word in words if text else []:
        text = pattern(word, whole).sub("*" * len(word), text)
    return text


def is_product_allowed(product: dict, words: list[str]) -> bool:
    description = product["description"]
    return (
        description is not None
        and not tag_hits(product["tags"], words)
        and not find_text_matches(description, words)
    )


@cache
def scanned(tables: Tables) -> list[tuple[dict, list[str], list[str]]]:
    words = WordListHistory(tables, "shop").now
    products = tables.rows("product_events")
    return [
        (
            row,
            find_text_matches(row["description"], words),
            tag_hits(row["tags"], words),
        )
        for row in products
    ]


def allowed_products(tables: Tables) -> list[dict]:
    return [
        row
        for row, text_matches, tag_matches in scanned(tables)
        if row["description"] is not None and not text_matches + tag_matches
    ]


def description_scan(tables: Tables) -> Iterator[tuple]:
    return (
        (row["seq"], bool(matches), len(matches), distinct(matches))
        for row, matches, _ in scanned(tables)
    )


def tag_scan(tables: Tables) -> Iterator[tuple]:
    return (
        (row["seq"], bool(matches), len(matches), distinct(matches))
        for row, _, matches in scanned(tables)
    )


def product_mask(tables: Tables) -> Iterator[tuple]:
    for row, text_matches, tag_matches in scanned(tables):
        masked_text = mask_words(row["description"], distinct(text_matches))
        masked_tags = row["tags"] and [
            mask_words(tag, distinct(tag_matches)) for tag in row["tags"]
        ]
        yield row["seq"], masked_text, masked_tags, (masked_text, masked_tags) != (
            row["description"],
            row["tags"],
        )


def moderation_report(tables: Tables) -> Iterator[tuple]:
    list_size = len(WordListHistory(tables, "shop").now)
    for row, text_matches, tag_matches in scanned(tables):
        matches, description = text_matches + tag_matches, row["description"] or ""
        previews = (
            text[:100] + "..." * (len(text) > 100)
            for text in (description, mask_words(description, distinct(text_matches)))
        )
        counts = len(text_matches), len(tag_matches), len(matches)
        yield row["seq"], row["product_id"], row["name"], *counts, distinct(
            matches
        ), not matches, *previews, list_size


def banned_word_impact(tables: Tables) -> Iterator[tuple]:
    for word in WordListHistory(tables, "shop").now:
        flagged = [
            (row, text_matches, tag_matches)
            for row, text_matches, tag_matches in scanned(tables)
            if word in text_matches + tag_matches
        ]
        yield (
            word,
            sum(text_matches.count(word) for _, text_matches, _ in flagged),
            sum(tag_matches.count(word) for _, _, tag_matches in flagged),
            len(flagged),
            len({row["store_id"] for row, _, _ in flagged} - {None}),
            sum(
                {*text_matches, *tag_matches} == {word}
                for _, text_matches, tag_matches in flagged
            ),
        )


def summarize_clean_product(row: dict) -> tuple:
    return tuple(
        row[column]
        for column in (
            "product_id",
            "name",
            "category",
            "store_id",
            "tags",
            "description",
            "description",
        )
    )


def product_gate(tables: Tables) -> Iterator[tuple]:
    return (
        (row["seq"], row["ts"], *summarize_clean_product(row))
        for row in allowed_products(tables)
    )


def product_gate_stream(tables: Tables) -> Iterator[tuple]:
    history = WordListHistory(tables, "shop")
    products = tables.rows("product_events")
    return (
        (row["seq"], *summarize_clean_product(row), False, 0)
        for row in products
        if is_product_allowed(row, history.at(row["ts"]))
    )


def censor_message(content: str | None, words: list[str]) -> tuple[str | None, bool]:
    return mask_words(content, words, whole=False), any(
        pattern(word, False).search(content or "") for word in words
    )


def chat_censor(tables: Tables) -> Iterator[tuple]:
    words = WordListHistory(tables, "chat").now
    return (
        (row["seq"], *censor_message(row["content"], words))
        for row in tables.rows("chat_messages")
    )


def chat_moderation_stream(tables: Tables) -> Iterator[tuple]:
    history = WordListHistory(tables, "chat")
    by_pair = defaultdict(list)
    for event in sort_events(tables.rows("block_events")):
        if event["action"] in ("block", "unblock") and None not in (
            event["user_id"],
            event["blocked_user_id"],
        ):
            by_pair[event["user_id"], event["blocked_user_id"]].append(event)
    for row in tables.rows("chat_messages"):
        actions = [
            event["action"]
            for event in by_pair[row["receiver"], row["sender"]]
            if event["ts"] <= row["ts"]
        ]
        is_blocked = actions[-1:] == ["block"]
        text, is_filtered = (
            ("[BLOCKED]", False)
            if is_blocked
            else censor_message(row["content"], history.at(row["ts"]))
        )
        passthrough = (
            row[column]
            for column in ("seq", "message_id", "sender", "receiver", "content")
        )
        yield *passthrough, text, is_blocked, is_filtered, row["sent_at"]


def block_periods_stream(tables: Tables) -> list[list]:
    periods, active_blocks = [], defaultdict(dict)
    for event in sort_events(tables.rows("block_events")):
        user_id = event["user_id"]
        blocked_id = event["blocked_user_id"]
        if (
            event["action"] == "block"
            and None not in (user_id, blocked_id)
            and blocked_id not in active_blocks[user_id]
        ):
            periods.append(
                [
                    event["seq"],
                    user_id,
                    blocked_id,
                    event["ts"],
                    None,
                    None,
                    len(active_blocks[user_id]) + 1,
                ]
            )
            active_blocks[user_id][blocked_id] = periods[-1]
        elif event["action"] == "unblock" and blocked_id in active_blocks[user_id]:
            active_blocks[user_id].pop(blocked_id)[4:6] = event["seq"], event["ts"]
    return periods


def replay_word_commands(
    tables: Tables, commands: list[dict] | None = None
) -> tuple[list[tuple], list[tuple], list[set[str]]]:
    """Replay commands against the shop word list.

    Return the responses, the updates as (action, word, source, seq), and snapshots of the list:
    the initial state followed by the state after each command.
    """
    banned = set(WordListHistory(tables, "shop").now)
    responses = []
    updates = []
    snapshots = [set(banned)]
    for row in sort_events(commands or tables.rows("word_commands")):
        command = row["command"]
        word = strip(row["word"]).lower()
        prev_banned = set(banned)
        status, skipped_count, is_banned = 200, 0, None
        match command:
            case "add" | "remove" | "check" if not word:
                status = 400
            case "add":
                status = 409 if word in banned else 200
                banned.add(word)
            case "remove":
                status = 200 if word in banned else 404
                banned.discard(word)
            case "check":
                is_banned = word in banned
            case "bulk-add" if row["words"]:
                requested_words = [
                    strip(item).lower() for item in row["words"] if strip(item)
                ]
                banned.update(requested_words)
                skipped_count = len(requested_words) - len(banned - prev_banned)
            case "clear" if row["confirm"]:
                banned.clear()
            case _:
                status = 400 if command in ("bulk-add", "clear") else 404
        added, removed = banned - prev_banned, prev_banned - banned
        source = {"bulk-add": "api-bulk", "clear": "api-clear"}.get(command, "api")
        updates += [
            ("ADD" if item in added else "REMOVE", item, source, row["seq"])
            for item in added | removed
        ]
        responses.append(
            (
                row["seq"],
                command,
                status,
                len(added),
                len(removed),
                skipped_count,
                is_banned,
                len(banned),
            )
        )
        snapshots.append(set(banned))
    return responses, updates, snapshots


def word_command_replay(tables: Tables) -> list[tuple]:
    return replay_word_commands(tables)[0]


def word_commands_to_gate(tables: Tables) -> Iterator[tuple]:
    commands = sort_events(tables.rows("word_commands"))
    snapshots = replay_word_commands(tables)[2]
    for row in tables.rows("product_events"):
        applied_count = bisect_right(
            commands, row["ts"], key=lambda command: command["ts"]
        )
        words = list(snapshots[applied_count])
        matches = sorted(
            {
                *find_text_matches(row["description"], words),
                *tag_hits(row["tags"], words),
            }
        )
        result = (
            ("error", [])
            if row["description"] is None
            else ("filtered" if matches else "clean", matches)
        )
        yield row["seq"], row["product_id"], *result, len(words), (
            commands[applied_count - 1]["seq"] if applied_count else None
        )


def replay_chat_commands(tables: Tables) -> tuple[list[tuple], set[str]]:
    """Replay commands against the chat word list and return the responses and the final list."""
    banned = set(WordListHistory(tables, "chat").now)
    responses = []
    for row in sort_events(tables.rows("word_commands")):
        command, prev_size = row["command"], len(banned)
        word = {"add": strip(row["word"]), "remove": row["word"]}.get(command) or None
        requested_words = {strip(word).lower()} - {""}
        banned = (
            banned | requested_words if command == "add" else banned - requested_words
        )
        status = "success" if word or command == "check" else "error"
        responses.append(
            (
                row["seq"],
                status,
                word and command,
                word,
                len(banned) != prev_size,
                len(banned),
            )
        )
    return responses, banned


def chat_word_commands(tables: Tables) -> list[tuple]:
    return replay_chat_commands(tables)[0]


def word_list_clear(tables: Tables) -> Iterator[tuple]:
    words = WordListHistory(tables, "shop").now
    return ((word, "shop", "REMOVE", "api-clear", len(words)) for word in words)
