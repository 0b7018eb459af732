"""Line-level deduplication: remove later occurrences of repeated runs of lines across the whole corpus.

Lines are hashed to ids, and a suffix array over the id sequences finds, for each line, the longest run starting there
that also starts earlier. A line that is unique in the corpus can't be part of such a run, so it only ends a sequence.
The suffix array passes process only ids and ranks; the texts are shuffled once, to join them with their runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    dense_rank,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lag,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from stallflow.functions.columns import let
from stallflow.llm.corpus import (
    DOC_KEY,
    join_by_document,
    skew_join_totals,
    key,
    pack_rows,
    stored,
    unpack_rows,
)
from stallflow.llm.suffix_array import (
    build_lcp_array,
    find_earlier_matches,
    build_suffix_array,
)

_WHITESPACE = " \t\n\x0b\x0c\r"
_LINE_SPLIT_PATTERN = r"\n(?=[^\S\n]*+\S)"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 30
) -> DataFrame:
    """Remove from each ``text`` the maximal runs of lines that also start earlier in the same or an earlier document.

    By default every such run is removed, so only the first occurrence of each line remains. Raise ``min_lines`` to keep
    lone braces or greetings: a run with fewer lines is then removed only if it has at least ``min_chars`` characters.

    Lines are compared without surrounding whitespace, and blank lines belong to the preceding line. Runs are detected
    on the input and may overlap. ``removed_runs`` lists each run's ``first_line`` (0-based), ``n_lines``, and the
    ``source_doc_id`` and ``source_line`` of an earlier occurrence; ``n_removed_lines`` counts the lines they cover. A
    text with no repeated runs, including a null one, is unchanged, and a fully duplicated text becomes empty. See
    :mod:`stallflow.llm.corpus` for other edge cases.
    """

    def clean_lines(lines: Column) -> Column:
        def meets_min_length(run: Column) -> Column:
            run_lines = transform(
                F.slice(lines, run["first_line"] + 1, run["n_lines"]), _strip_line
            )
            return (run["n_lines"] >= min_lines) | (
                length(array_join(run_lines, "")) >= min_chars
            )

        def remove_runs(runs: Column) -> Column:
            ranges = zip_with(
                runs["first_line"],
                runs["n_lines"],
                lambda start, n: sequence(start, start + n - 1),
            )
            kept_indices = array_except(
                sequence(lit(0), size(lines) - 1), flatten(ranges)
            )
            text = array_join(
                transform(kept_indices, lambda index: get(lines, index)), "\n"
            )
            return struct(
                text.alias("text"),
                (size(lines) - size(kept_indices)).alias("n_removed"),
                runs.alias("runs"),
            )

        return let(F.filter("runs", meets_min_length), remove_runs)

    joined = join_by_document(pack_rows(docs, *key()), find_repeated_runs(docs))
    result = when(isnotnull("runs"), let(_split_lines(col("row.text")), clean_lines))
    return unpack_rows(
        joined.select("row", explode(array(result)).alias("result")),
        text=coalesce("result.text", "row.text"),
        n_removed_lines=zeroifnull("result.n_removed").cast("long"),
        removed_runs=coalesce("result.runs", array()),
    )


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Return each document's maximal ``runs`` of lines, of any length, that also start earlier in the corpus.

    Documents with no repeated runs are omitted.
    """
    suffixes = build_suffix_array(_find_recurring_lines(docs))
    matches = find_earlier_matches(build_lcp_array(suffixes), suffixes.count())
    match_end = col("place") + col("length")
    is_maximal = match_end > lag(match_end, default=0).over(
        Window.partitionBy(*DOC_KEY).orderBy("place")
    )
    run = struct(
        col("place").cast("int").alias("first_line"),
        col("length").cast("int").alias("n_lines"),
        col("source_doc").alias("source_doc_id"),
        col("source_place").cast("int").alias("source_line"),
    )
    maximal_matches = matches.withColumn("is_maximal", is_maximal).filter("is_maximal")
    return maximal_matches.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(run)).alias("runs")
    )


def _find_recurring_lines(docs: DataFrame) -> DataFrame:
    split_docs = docs.select(
        inline(array(struct(*key(), _split_lines(col("text")).alias("lines"))))
    )
    indexed_lines = split_docs.select(
        *DOC_KEY, posexplode(transform("lines", _strip_line)).alias("place", "line")
    )
    line_hashes = stored(
        indexed_lines.filter("line != ''").select(
            *DOC_KEY, "place", xxhash64("line").alias("symbol")
        )
    )
    recurring_lines = skew_join_totals(
        line_hashes,
        line_hashes.groupBy("symbol").count().filter("count > 1"),
        "symbol",
        "semi",
    )
    segment_id = col("place") - dense_rank().over(
        Window.partitionBy(*DOC_KEY).orderBy("place")
    )
    return recurring_lines.withColumn("stretch", segment_id).distinct()


def _split_lines(text: Column) -> Column:
    return split(text, _LINE_SPLIT_PATTERN)


def _strip_line(line: Column) -> Column:
    return btrim(line, lit(_WHITESPACE))
