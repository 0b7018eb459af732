"""Multi-pattern substring search that avoids a cross join between texts and patterns (needles).

Spark has no built-in multi-pattern search. Needles totaling up to ``MAX_BROADCAST_CHARS`` are broadcast and matched in
one pass by an Aho-Corasick automaton, with no shuffle. Above that limit, the shortest needles are still broadcast, since
they match most often. The rest are joined to the texts' vocabulary, and tokens too short to match are never shuffled.
"""

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    contains,
    explode,
    flatten,
    left,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from stallflow.functions.columns import let, with_column_once
from stallflow.functions.text import longest_item
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import lookup
from stallflow.settings import MAX_BROADCAST_CHARS

# Maximum length of a needle's anchor (its join key). Longer needles are joined on the anchor, then verified in full.
_ANCHOR_LENGTH = 16

_TEXT_ID = "_text_id"
_CANDIDATES = "_candidates"


def with_occurrences(
    rows: DataFrame, text: Column, needles: DataFrame, row_id: str
) -> DataFrame:
    """Add ``occurrences``, an unordered struct array of the ``needles`` rows whose ``needle`` occurs in ``text``.

    ``row_id`` must be unique in ``rows``. Needles are matched literally and must contain a non-space character.
    """
    within_limit = needles.agg(
        F.sum(F.length("needle"))
    ).scalar() <= MAX_BROADCAST_CHARS.get(rows.sparkSession)
    broadcast_needles = needles.filter(within_limit).toArrow()
    if broadcast_needles.num_rows:
        return with_column_once(
            rows, "occurrences", _automaton_search(needles, broadcast_needles)(text)
        )

    needles = materialize_if_large(needles)
    min_length = _min_join_anchor_length(needles)
    needs_join = F.length(_anchor_substring()) >= min_length
    rows_with_id = rows.withColumn(_TEXT_ID, xxhash64(row_id))
    candidates_df = _join_via_vocabulary(
        rows_with_id.select(_TEXT_ID, text.alias("text")),
        needles.filter(needs_join),
        min_length,
    )
    candidates = coalesce(_CANDIDATES, array())
    matches = let(
        text,
        lambda full_text: F.filter(
            candidates, lambda candidate: contains(full_text, candidate["needle"])
        ),
    )
    if (short_needles := needles.filter(~needs_join).toArrow()).num_rows:
        matches = concat(matches, _automaton_search(needles, short_needles)(text))
    return with_column_once(
        rows_with_id.join(candidates_df, _TEXT_ID, "left"), "occurrences", matches
    ).drop(_TEXT_ID, _CANDIDATES)


def _anchor_substring() -> Column:
    return substring(longest_item(split("needle", " ")), 1, _ANCHOR_LENGTH)


def _min_join_anchor_length(needles: DataFrame) -> int:
    """Return the minimum anchor length for joined needles. All needles with shorter anchors fit in one broadcast."""
    remaining_chars = MAX_BROADCAST_CHARS.get(needles.sparkSession)
    chars_by_length = needles.groupBy(
        F.length(_anchor_substring()).alias("length")
    ).agg(F.sum(F.length("needle")).alias("characters"))
    for length, num_chars in sorted(chars_by_length.dropna().collect()):
        remaining_chars -= num_chars
        if remaining_chars < 0:
            return length
    return _ANCHOR_LENGTH


def _automaton_search(
    needles: DataFrame, table: pa.Table
) -> Callable[[Column], Column]:
    broadcast_needles = needles.sparkSession.sparkContext.broadcast(
        table.to_struct_array().combine_chunks()
    )

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for index, needle in enumerate(
            broadcast_needles.value.field("needle").to_pylist()
        ):
            automaton.add_word(needle, (*automaton.get(needle, ()), index))
        automaton.make_automaton()
        for texts in batches:
            offsets, needle_indices = [0], []
            for text in texts.to_pylist():
                needle_indices.extend(
                    {
                        index
                        for _, matched_indices in automaton.iter(text or "")
                        for index in matched_indices
                    }
                )
                offsets.append(len(needle_indices))
            yield pa.ListArray.from_arrays(
                offsets,
                broadcast_needles.value.take(pa.array(needle_indices, pa.int32())),
            )

    return arrow_udf(search, ArrayType(needles.schema))


def _join_via_vocabulary(
    texts: DataFrame, needles: DataFrame, min_length: int
) -> DataFrame:
    """Return candidate ``needles`` rows per text, for two large inputs and anchors of at least ``min_length``.

    An anchor has no spaces, so it can only occur within one space-delimited token of a text. The n-grams of the
    distinct tokens, which are far smaller than the full corpus, are therefore equi-joined to the anchors. This leaves a
    few candidates per text to verify against the full text. Hash collisions only add false-positive candidates.
    """
    grouped_needles = needles.groupBy("needle").agg(
        sort_array(collect_list(struct(*needles.columns))).alias("entries")
    )
    anchors = grouped_needles.select(
        xxhash64(_anchor_substring()).alias("anchor"), "entries"
    )
    tokens = texts.select(
        _TEXT_ID, explode(array_distinct(split("text", " "))).alias("chunk")
    )
    tokens = tokens.filter(F.length("chunk") >= min_length)
    token_id = xxhash64("chunk").alias("chunk_id")
    sliding_windows = regexp_extract_all(
        "chunk", lit(f"(?s)(?=(.{{{min_length},{_ANCHOR_LENGTH}}}))"), 1
    )
    ngrams = (
        tokens.select("chunk")
        .distinct()
        .select(token_id, explode(sliding_windows).alias("tail"))
        .withColumn("length", explode(sequence(lit(min_length), F.length("tail"))))
        .select("chunk_id", xxhash64(left("tail", "length")).alias("anchor"))
    )
    token_matches = (
        lookup(ngrams, anchors, ["anchor"], ["chunk_id"], "inner")
        .select("chunk_id", "entries")
        .distinct()
    )
    text_matches = lookup(
        tokens.select(_TEXT_ID, token_id),
        materialize_if_large(token_matches),
        ["chunk_id"],
        [_TEXT_ID],
        "inner",
    )
    candidates = (
        text_matches.select(_TEXT_ID, "entries").repartition(_TEXT_ID).distinct()
    )
    return candidates.groupBy(_TEXT_ID).agg(
        flatten(collect_list("entries")).alias(_CANDIDATES)
    )
