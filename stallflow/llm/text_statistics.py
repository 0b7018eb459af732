"""Counts that describe the shape of a text, as built-in expressions. They need no shuffle."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from stallflow.functions.columns import let
from stallflow.llm.corpus import (
    WORD_PATTERN,
    select_labelled_examples,
    matches,
    text_or_empty,
    with_struct_fields,
)

_WINDOW_WORDS = 3

# The ratios that quality models learn from, each with its numerator and its denominator.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "upper_case_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add these counts of each text, all 0 for a null or empty one:

    * ``n_words``: runs of characters other than ASCII white space, and ``word_chars``, the code points in them.
    * ``n_symbols`` (any of ``#*$%&|<>``), ``n_exclamations``, ``n_upper`` and ``n_digits``: such characters.
    * ``n_lines``: lines with a word, and ``n_dup_lines``, those of them that equal an earlier one.
    * ``n_repeat_words``: words inside any occurrence of a three-word window that the text holds more than once.
    """
    text = text_or_empty()
    parts = struct(
        matches(text, WORD_PATTERN).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # One pass over the text leaves the few characters that the classes below are counted in.
        array_join(matches(text, r"[^a-z ]+"), "").alias("marked"),
    )
    return with_struct_fields(docs, let(parts, _build_counts_struct))


def feature(name: str) -> Column:
    """One of ``FEATURES``, from the columns of :func:`with_statistics`."""
    numerator, denominator = FEATURES[name]
    return col(numerator) / greatest(denominator, lit(1))


def collect_quality_examples(
    examples: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """The features and labels of at most ``max_examples`` rows of :func:`labelled_statistics`, in a seeded order."""
    rows = examples.select(
        F.hash("doc_id").alias("draw"),
        "label",
        *(feature(name).alias(name) for name in FEATURES),
    )
    table = np.array(
        rows.orderBy(*rows.columns).limit(max_examples).collect(), float
    ).reshape(-1, len(rows.columns))
    return table[:, 2:], table[:, 1] > 0


def labelled_statistics(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    return with_statistics(
        select_labelled_examples(docs, labels, "quality", max_examples)
    )


def _build_counts_struct(parts: Column) -> Column:
    def characters(kind: str) -> Column:
        return length(array_join(matches(parts["marked"], f"{kind}+"), ""))

    counts = {
        "n_words": size(parts["words"]),
        "word_chars": length(array_join(parts["words"], "")),
        "n_symbols": characters("[#*$%&|<>]"),
        "n_dup_lines": size(parts["lines"]) - size(array_distinct(parts["lines"])),
        "n_repeat_words": let(parts["words"], _count_repeated_words),
        "n_lines": size(parts["lines"]),
        "n_exclamations": characters("!"),
        "n_upper": characters(r"\p{Lu}"),
        "n_digits": characters("[0-9]"),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Sorting by a short hash finds the few windows that may repeat. Sorting those by their words settles it."""

    def window(start: Column) -> list[Column]:
        return [
            get(words, start + step if step else start) for step in range(_WINDOW_WORDS)
        ]

    def hashed(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*window(start)), 32).bitwiseOR(start)

    def spelled(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("window"), start.alias("start")
        )

    by_hash = transform(F.slice(words, _WINDOW_WORDS, size(words)), hashed)
    suspects = _filter_duplicate_entries(by_hash, lambda entry: shiftright(entry, 32))
    repeated = _filter_duplicate_entries(
        transform(suspects, spelled), lambda entry: entry["window"]
    )
    covered = transform(
        repeated["start"],
        lambda start: array(*(start + step for step in range(_WINDOW_WORDS))),
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicate_entries(
    entries: Column, group: Callable[[Column], Column]
) -> Column:
    """The entries that share their group with another. Entries must sort by their group first."""

    def with_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, place: (group(entry) == group(get(ordered, place - 1)))
            | (group(entry) == group(get(ordered, place + 1))),
        )

    return let(sort_array(entries), with_neighbour)
