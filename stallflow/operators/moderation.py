"""Product moderation: find, count and mask whole-word matches of banned words in descriptions and tags.

Product names are never checked. Ban list entries are counted independently, so a phrase and a word in it both count.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    equal_null,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stallflow.functions.columns import with_column_once
from stallflow.functions.text import mask_words, normalized, preview, whole_word_pattern
from stallflow.functions.times import time_or_now, utc_date, format_utc
from stallflow.operators.ban_list import BanList
from stallflow.operators.sizing import repartition_if_needed

CLEAN = "clean"
FILTERED = "filtered"
ERROR = "error"

MISSING_DESCRIPTION = "missing_description"
PREVIEW_LENGTH = 100

REJECTED_PRODUCT_SCHEMA = (
    "product_id string, store_id string, banned_words_found array<string>, error string"
)


def with_hits(
    products_df: DataFrame, ban_list: BanList, row_id: str = "seq"
) -> DataFrame:
    """Add ``hits``: one ``(word, in_text, in_tags)`` struct per matched ban list entry, in the order entries are applied.

    ``in_text`` is the match count in the description, and ``in_tags`` holds one count per tag. A tag that equals an
    entry counts once, even for an entry like ``c++`` that has no trailing word boundary.
    """
    tags = coalesce(transform("tags", normalized), array())

    def count_hits(word: Column) -> Column:
        pattern = whole_word_pattern(word)
        tag_counts = transform(
            tags,
            lambda tag: when(tag == word, 1).otherwise(
                _count_occurrences(tag, pattern)
            ),
        )
        return struct(
            word.alias("word"),
            _count_occurrences("description", pattern).alias("in_text"),
            tag_counts.alias("in_tags"),
        )

    text = concat_ws(" ", "description", lower(array_join("tags", " ")))
    hits = F.filter(
        transform("candidates", count_hits),
        lambda hit: hit["in_text"] + _array_sum(hit["in_tags"]) > 0,
    )
    return with_column_once(
        ban_list.with_candidates(repartition_if_needed(products_df), text, row_id),
        "hits",
        hits,
    ).drop("candidates")


def text_count() -> Column:
    return _array_sum("hits.in_text")


def tag_count() -> Column:
    return _array_sum(flatten("hits.in_tags"))


def banned_words_in_description() -> Column:
    """Return the banned words found in the description."""
    return F.filter("hits", lambda hit: hit["in_text"] > 0)["word"]


def banned_words_in_tags() -> Column:
    """Return the banned words found in the tags, ordered by the first tag that each one matches."""

    def to_sort_key(hit: Column, index: Column) -> Column:
        first_tag = array_position(
            transform(hit["in_tags"], lambda count: count > 0), True
        )
        return struct(
            first_tag.alias("first_tag"),
            index.alias("index"),
            hit["word"].alias("word"),
        )

    return sort_array(
        F.filter(transform("hits", to_sort_key), lambda hit: hit["first_tag"] > 0)
    )["word"]


def all_banned_words() -> Column:
    """Return the banned words found in the description, followed by those found only in the tags."""
    return array_union(banned_words_in_description(), banned_words_in_tags())


def scan_descriptions(products_df: DataFrame, ban_list: BanList) -> DataFrame:
    """Return each product's moderation verdict based on its description only."""
    descriptions_df = products_df.select(
        "seq", "description", lit(None).cast("array<string>").alias("tags")
    )
    return _select_verdict(
        with_hits(descriptions_df, ban_list),
        text_count(),
        banned_words_in_description(),
    )


def scan_tags(products_df: DataFrame, ban_list: BanList) -> DataFrame:
    """Return each product's moderation verdict based on its tags only."""
    tags_df = products_df.select(
        "seq", lit(None).cast("string").alias("description"), "tags"
    )
    return _select_verdict(
        with_hits(tags_df, ban_list), tag_count(), banned_words_in_tags()
    )


def classify_products(
    products_df: DataFrame, ban_list: BanList, row_id: str = "seq"
) -> DataFrame:
    """Add ``hits`` and ``outcome``. A product with a null description can't be classified and is marked ``ERROR``."""
    outcome = (
        when(isnull("description"), ERROR)
        .when(size("hits") > 0, FILTERED)
        .otherwise(CLEAN)
    )
    return with_hits(products_df, ban_list, row_id).withColumn("outcome", outcome)


def filter_allowed_products(products_df: DataFrame, ban_list: BanList) -> DataFrame:
    """Return the products that pass moderation, unchanged."""
    return passed(classify_products(products_df, ban_list))


def passed(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter(col("outcome") == CLEAN).drop("hits", "outcome")


def rejected(classified_df: DataFrame, *id_columns: Column | str) -> DataFrame:
    """Return the products that failed moderation, with the banned words found or the error."""
    return classified_df.filter(col("outcome") != CLEAN).select(
        *id_columns,
        "product_id",
        "store_id",
        all_banned_words().alias("banned_words_found"),
        when(col("outcome") == ERROR, MISSING_DESCRIPTION).alias("error"),
    )


def clean_product_columns(now: datetime | None = None) -> dict[str, Column]:
    """Return the columns that replace ``description`` on a product that passed moderation."""
    return {
        "original_description": col("description"),
        "filtered_description": col("description"),
        "has_profanity": lit(False),
        "profanity_count": lit(0),
        "banned_words_found": array().cast("array<string>"),
        "filter_timestamp": format_utc(time_or_now(now)),
    }


def to_clean_products(products_df: DataFrame, now: datetime | None = None) -> DataFrame:
    return products_df.withColumns(clean_product_columns(now)).drop("description")


def mask_banned_words(products_df: DataFrame, ban_list: BanList) -> DataFrame:
    """Add ``filtered_description`` and ``filtered_tags``, with matches replaced by asterisks, and ``was_masked``."""
    masked_df = with_hits(products_df, ban_list).withColumns(
        {
            "filtered_description": mask_words(
                "description", banned_words_in_description(), whole_words=True
            ),
            "filtered_tags": transform(
                "tags",
                lambda tag: mask_words(tag, banned_words_in_tags(), whole_words=True),
            ),
        }
    )
    is_unchanged = equal_null("filtered_description", "description") & equal_null(
        "filtered_tags", "tags"
    )
    return masked_df.withColumn("was_masked", ~is_unchanged)


def dry_run(products_df: DataFrame, ban_list: BanList) -> DataFrame:
    """Report the moderation result for every product without dropping any. A null description is treated as empty."""
    return mask_banned_words(products_df, ban_list).select(
        "seq",
        "product_id",
        "name",
        text_count().alias("text_count"),
        tag_count().alias("tag_count"),
        (text_count() + tag_count()).alias("profanity_count"),
        all_banned_words().alias("banned_words_found"),
        (size("hits") == 0).alias("would_be_accepted"),
        preview("description", PREVIEW_LENGTH).alias("description_preview"),
        preview("filtered_description", PREVIEW_LENGTH).alias(
            "filtered_description_preview"
        ),
        lit(ban_list.size()).cast("bigint").alias("total_banned_words"),
    )


def outcome_counts() -> list[Column]:
    """Return aggregate expressions over classified products: ``total``, ``filtered``, ``clean`` and ``errors``."""
    aliases = {FILTERED: "filtered", CLEAN: "clean", ERROR: "errors"}
    counts = (
        count_if(col("outcome") == outcome).alias(name)
        for outcome, name in aliases.items()
    )
    return [F.count("outcome").alias("total"), *counts]


def find_verdict_changes(classified_df: DataFrame, new_ban_list: BanList) -> DataFrame:
    """Return the products whose outcome differs under ``new_ban_list``, with ``change`` and the ``words`` causing it."""
    reclassified_df = classify_products(
        classified_df.withColumnsRenamed(
            {"hits": "hits_then", "outcome": "outcome_then"}
        ),
        new_ban_list,
    )
    change = when(col("outcome") == CLEAN, "reinstate").otherwise("withdraw")
    return (
        reclassified_df.filter("outcome != outcome_then")
        .withColumns(
            {
                "change": change,
                "words": sort_array(concat("hits.word", "hits_then.word")),
            }
        )
        .drop("hits", "outcome", "hits_then", "outcome_then")
    )


def apply_verdict_changes(
    clean_products_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Remove withdrawn products from the clean products and add reinstated ones."""
    reinstated_df = to_clean_products(
        changes_df.filter("change = 'reinstate'").drop("change", "words")
    )
    return clean_products_df.join(
        changes_df.select("seq"), "seq", "left_anti"
    ).unionByName(reinstated_df)


def compute_word_impact(
    products_df: DataFrame, ban_list: BanList, words_df: DataFrame
) -> DataFrame:
    """For each word in ``words_df``, count its hits, the products and stores affected, and the products only it rejects."""
    hits_df = with_hits(products_df, ban_list).select(
        "store_id", (size("hits") == 1).alias("alone"), inline("hits")
    )
    impact_df = hits_df.groupBy("word").agg(
        F.sum("in_text").alias("description_hits"),
        F.sum(_array_sum("in_tags")).alias("tag_hits"),
        F.count("*").alias("products"),
        count_distinct("store_id").alias("stores"),
        count_if("alone").alias("sole_reason"),
    )
    return words_df.select("word").join(impact_df, "word", "left").fillna(0)


def aggregate_daily_store_outcomes(classified_df: DataFrame) -> DataFrame:
    """Count outcomes per store and UTC day, with the banned word that matched the most filtered products."""
    # Explode each product into a null-word row for the outcome counts plus one row per word, so it is classified once.
    words = when(col("outcome") == FILTERED, col("hits.word")).otherwise(array())
    per_word_df = (
        classified_df.withColumn(
            "word", explode(array_append(words, lit(None).cast("string")))
        )
        .withColumn("outcome", when(isnull("word"), col("outcome")))
        .groupBy("store_id", utc_date("ts").alias("day"), "word")
        .agg(*outcome_counts(), F.count("word").alias("offences"))
    )
    top_word_sort_key = when(isnotnull("word"), struct(-col("offences"), "word"))
    return per_word_df.groupBy("store_id", "day").agg(
        *(F.sum(name).alias(name) for name in ("total", "clean", "filtered", "errors")),
        (F.sum("filtered") / F.sum("total")).alias("filtered_share"),
        min_by("word", top_word_sort_key).alias("top_word"),
    )


def _select_verdict(
    scanned_df: DataFrame, hit_count: Column, words: Column
) -> DataFrame:
    return scanned_df.select(
        "seq",
        (hit_count > 0).alias("has_profanity"),
        hit_count.alias("profanity_count"),
        words.alias("banned_words_found"),
    )


def _count_occurrences(text: Column | str, pattern: Column) -> Column:
    return coalesce(regexp_count(text, pattern), lit(0))


def _array_sum(counts: Column | str) -> Column:
    return aggregate(counts, lit(0), lambda acc, x: acc + x)
