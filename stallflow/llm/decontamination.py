"""Benchmark decontamination using a prefix-filtered set join and only built-in Spark expressions.

Each window of a benchmark item is a set of shingles with their offsets. A document can contain the window only if it
contains every shingle, so the join prefix is a single token: the window's rarest shingle in the corpus. Length and
position filters prune matches where the window can't fit, and the remaining candidates are verified word for word.

Benchmark tokens are broadcast in blocks of bounded size, so corpus shingles are never shuffled.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from stallflow.functions.columns import let
from stallflow.llm.corpus import (
    BROADCAST_ROWS,
    DOC_KEY,
    ascii_lower,
    join_by_document,
    key,
    matches,
    pack_rows,
    stored,
    unpack_rows,
    text_or_empty,
)

# ASCII letters and digits, plus all non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

_SHINGLE_WORDS = 3


def with_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = 10
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark_df`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Matching ignores
    ASCII case. The added columns are ``n_words``; ``n_hit``, the number of words covered by any matched window;
    ``item_ids``, the matched item ids as sorted, deduplicated strings; and ``contaminated``. Null document and item
    texts have no words. An item with a null id counts towards ``n_hit`` but is omitted from ``item_ids``.
    """
    occurrences_df = occurrences(docs_df, benchmark_df, window_words)
    hit_positions = transform(
        "spans",
        lambda span: sequence(span["start"], span["start"] + span["length"] - 1),
    )
    hits_df = (
        occurrences_df.groupBy(*DOC_KEY)
        .agg(
            collect_set(struct("start", "length")).alias("spans"),
            collect_set("item_id").alias("item_ids"),
        )
        .select(
            *DOC_KEY,
            size(array_distinct(flatten(hit_positions))).alias("n_hit"),
            "item_ids"
        )
    )
    packed_df = pack_rows(
        docs_df,
        *key(),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("n_words")
    )
    return unpack_rows(
        join_by_document(packed_df, stored(hits_df)),
        "n_words",
        n_hit=zeroifnull("n_hit").cast("long"),
        item_ids=coalesce(sort_array("item_ids"), array()),
        contaminated=isnotnull("n_hit"),
    )


def occurrences(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return every benchmark window match: the document key, ``start`` and ``length`` in words, and ``item_id``."""
    windows_df = stored(_benchmark_windows(benchmark_df, window_words))
    tokens_df = stored(_window_shingles(windows_df))
    widths = [row.width for row in tokens_df.select("width").distinct().collect()] or [
        _SHINGLE_WORDS
    ]
    shingles_df = _document_shingles(docs_df, sorted(widths))

    matched_df = _probe_in_blocks(
        tokens_df.select("shingle").distinct(),
        lambda block_df: shingles_df.join(block_df, "shingle"),
    )
    token_counts_df = tokens_df.join(
        matched_df.groupBy("shingle").count(), "shingle", "left"
    ).fillna(0, "count")
    rarest_df = token_counts_df.groupBy("window").agg(
        F.min(struct("count", "shingle", "offset", "length")).alias("token")
    )
    prefixes_df = stored(
        rarest_df.select("token.*").filter("count > 0").drop("count").distinct()
    )

    def find_candidates(block_df: DataFrame) -> DataFrame:
        aligned_df = shingles_df.join(block_df, "shingle").withColumn(
            "start", col("place") - col("offset")
        )
        in_bounds_df = aligned_df.filter("start >= 0 AND start + length <= size(words)")
        # Clamp the start: Spark may evaluate this as the next join's key before applying the bounds filter.
        window = array_join(
            F.slice("words", greatest("start", lit(0)) + 1, "length"), " "
        )
        return in_bounds_df.select(
            *DOC_KEY, "start", "length", ascii_lower(window).alias("window")
        )

    return (
        _probe_in_blocks(prefixes_df, find_candidates)
        .join(windows_df, "window")
        .drop("window")
    )


def _benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    items_df = benchmark_df.select(
        col("item_id").cast("string"),
        matches(ascii_lower(col("text")), WORD_PATTERN).alias("words"),
    )
    window_starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    exploded_df = items_df.filter(size("words") > 0).withColumn(
        "first", explode(window_starts)
    )
    window = array_join(F.slice("words", "first", window_words), " ")
    return exploded_df.select("item_id", window.alias("window")).distinct()


def _window_shingles(windows_df: DataFrame) -> DataFrame:
    """Return the shingles of each distinct window. A window shorter than a full shingle yields one narrower shingle."""
    hashed_df = (
        windows_df.select("window")
        .distinct()
        .withColumn("hashes", _hash_words(split("window", " ")))
    )
    hashed_df = hashed_df.withColumns(
        {"length": size("hashes"), "width": least(size("hashes"), lit(_SHINGLE_WORDS))}
    )
    exploded_df = hashed_df.withColumn(
        "offset", explode(sequence(lit(0), col("length") - col("width")))
    )
    return exploded_df.withColumn(
        "shingle", _shingle_hash(col("offset"), _SHINGLE_WORDS)
    ).drop("hashes")


def _document_shingles(docs_df: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per word and shingle width. Within a stage, a document's rows share its arrays without copying."""

    def build_doc_struct(words: Column) -> Column:
        return array(
            struct(*key(), words.alias("words"), _hash_words(words).alias("hashes"))
        )

    tokenized_df = docs_df.select(
        inline(let(matches(text_or_empty(), WORD_PATTERN), build_doc_struct))
    )
    exploded_df = tokenized_df.select("*", posexplode("hashes").alias("place", "hash"))
    shingles = [_shingle_hash(col("place"), width) for width in widths]
    shingle = shingles[0] if len(widths) == 1 else explode(array(*shingles))
    return exploded_df.select(*DOC_KEY, "words", "place", shingle.alias("shingle"))


def _hash_words(words: Column) -> Column:
    """Hash each lowercased word.

    Unicode lowercasing is much cheaper than ASCII-only lowercasing, and can only add candidates for the exact check.
    """
    return transform(words, lambda word: xxhash64(lower(word)))


def _shingle_hash(start: Column, width: int) -> Column:
    return xxhash64(*(get("hashes", start + offset) for offset in range(width)))


def _probe_in_blocks(
    tokens_df: DataFrame, probe: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split ``tokens_df`` into blocks small enough to broadcast, apply ``probe`` to each and union the results."""
    num_blocks = max(
        1, math.ceil(tokens_df.count() / BROADCAST_ROWS.get(tokens_df.sparkSession))
    )
    block_id = pmod(xxhash64(*tokens_df.columns), num_blocks)
    return reduce(
        DataFrame.union,
        (probe(broadcast(tokens_df.filter(block_id == i))) for i in range(num_blocks)),
    )
