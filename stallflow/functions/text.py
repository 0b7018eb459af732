"""Unicode-aware text functions that behave consistently across scripts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    btrim,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    struct,
    substring,
    transform,
    try_validate_utf8,
    upper,
    when,
)

from stallflow.functions.columns import ColumnOrName, column

# The code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Letters, numbers and the underscore. Java's lookbehind only steps by whole code points if the pattern contains a
# character outside the Basic Multilingual Plane, so one such letter is included explicitly.
WORD_CHARACTER = "[\\p{L}\\p{N}_\N{DESERET CAPITAL LETTER LONG I}]"


def stripped(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def normalized(text: ColumnOrName) -> Column:
    """Trim and lowercase text for word comparison."""
    return lower(stripped(text))


def non_empty(text: ColumnOrName) -> Column:
    """Return the text, or null if it is empty."""
    return when(octet_length(text) > 0, column(text))


def non_blank_items(texts: ColumnOrName) -> Column:
    """Trim each string in an array and drop null and blank elements."""
    return F.filter(transform(texts, stripped), lambda item: item != "")


def fold_case(text: ColumnOrName) -> Column:
    """Case-fold text so that strings compare equal whenever a case-insensitive regex would treat them as equal.

    Lowercasing alone is not enough: it keeps the final sigma distinct and expands the dotted capital I to two
    code points.
    """
    return upper(lower(replace(text, lit("İ"), lit("i"))))


def tokens(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return transform(
        regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0), lambda token: lower(token)
    )


def longest_item(texts: ColumnOrName) -> Column:
    """Return the longest string in an array."""
    return array_max(
        transform(texts, lambda text: struct(length(text), text.alias("text")))
    )["text"]


def try_decode_utf8(value: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(column(value).cast("string"))


def decode_utf8_lossy(value: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, substituting a replacement character for each invalid sequence."""
    return make_valid_utf8(column(value).cast("string"))


def literal_pattern(word: Column) -> Column:
    """Build a case-insensitive regex that matches ``word`` literally."""
    return concat(
        lit(r"(?iu:\Q"), replace(word, lit(r"\E"), lit(r"\E\\E\Q")), lit(r"\E)")
    )


def whole_word_pattern(word: Column) -> Column:
    """Like :func:`literal_pattern`, but require a word boundary at both ends.

    A boundary has a word character on exactly one side. Java's built-in word boundary is not used because it treats
    combining marks and superscript digits differently.
    """
    lookbehind = when(
        word.rlike(rf"\A{WORD_CHARACTER}"), f"(?<!{WORD_CHARACTER})"
    ).otherwise(f"(?<={WORD_CHARACTER})")
    lookahead = when(
        word.rlike(rf"{WORD_CHARACTER}\z"), f"(?!{WORD_CHARACTER})"
    ).otherwise(f"(?={WORD_CHARACTER})")
    return concat(lookbehind, literal_pattern(word), lookahead)


def mask_words(text: ColumnOrName, words: ColumnOrName, whole_words: bool) -> Column:
    """Mask each of ``words`` with one asterisk per character. Words are applied in order, each to the prior result."""
    build_pattern = whole_word_pattern if whole_words else literal_pattern
    return aggregate(
        words,
        text,
        lambda acc, word: regexp_replace(
            acc, build_pattern(word), repeat(lit("*"), length(word))
        ),
    )


def preview(text: ColumnOrName, width: int) -> Column:
    """Truncate text to ``width`` characters, appending an ellipsis if it was longer. Null becomes an empty string."""
    return concat_ws("", substring(text, 1, width), when(length(text) > width, "..."))
