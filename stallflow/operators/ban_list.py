"""Prefilters a banned-word list to the candidate entries that might occur in each text.

Running one regular expression per entry over every text would cost O(entries * texts). Instead each row gets a short
list of candidates, with no false negatives, and only those are checked exactly.
"""

import json
from collections import defaultdict
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    from_json,
    lit,
    regexp_replace,
    sort_array,
    split,
    transform,
    unix_micros,
    xxhash64,
)

from stallflow.functions.columns import ColumnOrName
from stallflow.functions.text import fold_case, longest_item
from stallflow.operators.ordered import join_as_of, latest
from stallflow.operators.substring import with_occurrences
from stallflow.operators.word_lists import SHOP, get_periods_for_list, get_open_periods
from stallflow.settings import MAX_INLINE_ENTRIES
from stallflow.sources.scratch import materialize

# Field order determines entry precedence: longest first, then oldest first. Times are epoch microseconds.
_ENTRY = "struct<shortness: int, valid_from: bigint, opened_seq: bigint, valid_to: bigint, word: string>"

_BETWEEN_LETTERS = r"\P{L}+"

# Masking writes asterisks, which a later entry may then match, so a needle never contains one.
_ASTERISK = r" *\* *"

# Caseless sentinel letter prepended to every text. Entries whose needle would be empty use it, so they are always found.
_ALWAYS = "\N{LATIN LETTER DENTAL CLICK}"


class BanList:
    """A list of banned entries, matched either as whole words or as substrings.

    Each entry has a needle: a substring that a text must contain for the entry to match. For a small whole-word list,
    the needle is a letter-only token that is looked up with built-in functions. All other lists use a substring search.
    """

    def __init__(self, periods: DataFrame, *, whole_words: bool, by_time: bool):
        self.whole_words = whole_words
        self.by_time = by_time
        self._entries = periods.selectExpr(
            "-length(word) AS shortness",
            "unix_micros(valid_from) AS valid_from",
            "opened_seq",
            "unix_micros(valid_to) AS valid_to",
            "word",
        )

    @classmethod
    def current(cls, updates: DataFrame, word_list: str = SHOP) -> "BanList":
        """Build the latest version of the list, which applies to every row regardless of event time."""
        return cls(
            get_open_periods(updates, word_list),
            whole_words=word_list == SHOP,
            by_time=False,
        )

    @classmethod
    def over_time(cls, updates: DataFrame, word_list: str = SHOP) -> "BanList":
        """Build a point-in-time list, which checks each row against the entries valid at the row's ``ts``."""
        return cls(
            get_periods_for_list(updates, word_list),
            whole_words=word_list == SHOP,
            by_time=True,
        )

    def size(self) -> int:
        """Return the number of entries, or the number of validity periods for a point-in-time list."""
        return (
            self._entries.count() if self._short_list is None else len(self._short_list)
        )

    def with_candidates(
        self, df: DataFrame, text: ColumnOrName, row_id: str = "seq"
    ) -> DataFrame:
        """Add ``candidates``: the entries that may occur in ``text``, longest first and then in insertion order."""
        haystack = concat_ws(" ", lit(_ALWAYS), fold_case(text))
        if self.whole_words and self._short_list is not None:
            matched = self._look_up_letter_runs(df, haystack)
        elif self.by_time and self._short_list is None:
            matched = self._look_up_history(df, haystack, row_id)
        else:
            matched = with_occurrences(
                df, haystack, _with_search_substrings(self._entries, _ASTERISK), row_id
            )
        active_entries = (
            F.filter("occurrences", _is_valid_at_event_time)
            if self.by_time
            else "occurrences"
        )
        return matched.withColumn(
            "candidates", array_distinct(sort_array(active_entries)["word"])
        ).drop("occurrences")

    @cached_property
    def _short_list(self) -> list[Row] | None:
        limit = MAX_INLINE_ENTRIES.get(self._entries.sparkSession)
        rows = _with_search_substrings(self._entries, _BETWEEN_LETTERS).take(limit + 1)
        return rows if len(rows) <= limit else None

    def _look_up_history(
        self, df: DataFrame, haystack: Column, row_id: str
    ) -> DataFrame:
        """Search for each distinct word once, then as-of join each match to the period valid at the row's time.

        Rows are keyed by timestamp and a hash of ``row_id``. Rows that collide share their candidates, which is harmless.
        """
        entries = materialize(self._entries)
        words = _with_search_substrings(entries.select("word").distinct(), _ASTERISK)
        keyed = df.withColumns({"_row": xxhash64(row_id), "_time": unix_micros("ts")})
        searched = with_occurrences(
            keyed.select("_row", "_time", haystack.alias("text")),
            col("text"),
            words,
            "_row",
        )
        matches = materialize(
            searched.selectExpr(
                "_row AS seq", "_time AS ts", "explode(occurrences.word) AS word"
            )
        )
        period_starts = entries.selectExpr(
            "word", "valid_from AS ts", "opened_seq AS seq", "struct(*) AS entry"
        )
        joined = join_as_of(matches, period_starts, ["word"], period=latest("entry"))
        active_matches = joined.filter(
            "period.valid_from <= ts AND coalesce(period.valid_to > ts, true)"
        )
        per_row = active_matches.groupBy(
            col("seq").alias("_row"), col("ts").alias("_time")
        )
        per_row = materialize(per_row.agg(collect_list("period").alias("occurrences")))
        occurrences = coalesce("occurrences", array()).alias("occurrences")
        return keyed.join(per_row, ["_row", "_time"], "left").select(
            *df.columns, occurrences
        )

    def _look_up_letter_runs(self, df: DataFrame, haystack: Column) -> DataFrame:
        """Look up tokens in a literal map. Spark scans such maps linearly, so prefilter with a hashed ``IN`` list."""
        entries_by_needle = defaultdict(list, {_ALWAYS: []})
        for entry in self._short_list:
            entries_by_needle[entry.needle].append(entry.asDict())
        entry_map = from_json(
            lit(json.dumps(entries_by_needle, ensure_ascii=False)),
            f"map<string, array<{_ENTRY}>>",
        )
        needles_sql = ", ".join(f"'{needle}'" for needle in entries_by_needle)
        matched_tokens = array_distinct(
            expr(f"filter(_runs, run -> run IN ({needles_sql}))")
        )
        return (
            df.withColumn("_runs", split(haystack, _BETWEEN_LETTERS))
            .withColumn(
                "occurrences",
                flatten(transform(matched_tokens, lambda token: entry_map[token])),
            )
            .drop("_runs")
        )


def _with_search_substrings(entries: DataFrame, separator: str) -> DataFrame:
    longest_segment = longest_item(split(fold_case("word"), separator))
    return entries.withColumn(
        "needle", regexp_replace(longest_segment, r"\A\z", _ALWAYS)
    )


def _is_valid_at_event_time(entry: Column) -> Column:
    event_time = unix_micros("ts")
    return (entry["valid_from"] <= event_time) & coalesce(
        entry["valid_to"] > event_time, lit(True)
    )
