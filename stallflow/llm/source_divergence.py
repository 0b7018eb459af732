"""Measure vocabulary divergence between the sources of each language and find each source's most distinctive terms.

Terms are runs of ASCII letters and non-ASCII characters, with ASCII letters lowercased. Distributions are smoothed,
stored as integer parts per billion, and compared by triangular discrimination, ``(p - q) ** 2 // (p + q)`` per term.
Integer arithmetic makes every result exact and independent of summation order.

A null text, language or source is treated as an empty string. Every row counts as a document, including duplicates, and
texts are never truncated. Other columns are ignored, and empty input produces an empty result.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from stallflow.llm.batches import SPACE, chunk_batches, group_indices
from stallflow.llm.corpus import stored
from stallflow.operators.ordered import top_n_per_key
from stallflow.operators.skew import lookup

GROUP = ["lang", "source"]

_WHOLE = 1_000_000_000
_PSEUDO_COUNT = 2

_LOWER_OR_BLANK = bytes(
    byte if byte > 127 else byte | 32 if chr(byte).isalpha() else SPACE
    for byte in range(256)
)

# A task aggregates and flushes its per-document term counts once it has buffered this many.
_HELD_COUNTS = 1_000_000

# Sources are compared in tiles of two source bands and one term shard. These are the approximate sizes of each.
_BAND_SOURCES = 128
_SHARD_TERMS = 8192


def term_counts(docs: DataFrame) -> DataFrame:
    """Return the term frequency (``count``) and document frequency (``documents``) per language, source and term."""
    texts = docs.select(
        *_group_columns(), coalesce("text", lit("")).cast("binary").alias("text")
    )
    partial_counts = texts.mapInArrow(
        _count_terms,
        "lang string, source string, term binary, count long, documents long",
    )
    totals = (F.sum(name).alias(name) for name in ("count", "documents"))
    return partial_counts.groupBy(*GROUP, col("term").cast("string").alias("term")).agg(
        *totals
    )


@dataclass(frozen=True)
class TermDistributions:
    """Each source's distribution over the vocabulary of its language, stored sparsely.

    ``terms`` has one row per source and observed term, with its probability ``p`` in the source and ``q`` in the language.
    ``sources`` has one row per source, with the probability ``unseen`` of any other term and the vocabulary size ``n_terms``.
    """

    terms: DataFrame
    sources: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, min_documents: int = 10) -> "TermDistributions":
        """Build the distributions over the terms that occur in at least ``min_documents`` documents of a language."""
        counts = stored(term_counts(docs))
        lang_counts = counts.groupBy("lang", "term").agg(
            F.sum("count").alias("lang_count"),
            F.sum("documents").alias("lang_documents"),
        )
        vocabulary = lang_counts.filter(col("lang_documents") >= min_documents).hint(
            "shuffle_hash"
        )
        vocab_counts = stored(
            counts.drop("documents").join(
                vocabulary.drop("lang_documents"), ["lang", "term"]
            )
        )

        # Include sources with no vocabulary terms, since they still have a smoothed distribution.
        all_source_counts = vocab_counts.unionByName(
            docs.select(*_group_columns()).distinct(), allowMissingColumns=True
        )
        totals = stored(
            all_source_counts.groupBy(*GROUP).agg(
                zeroifnull(F.sum("count")).alias("total")
            )
        )
        vocab_sizes = vocab_counts.groupBy("lang").agg(
            count_distinct("term").alias("n_terms")
        )
        lang_stats = totals.groupBy("lang").agg(
            F.sum("total").alias("lang_total"), F.count("*").alias("n_sources")
        )
        source_stats = lookup(
            totals,
            lang_stats.join(vocab_sizes, "lang", "left").fillna(0),
            ["lang"],
            ["source"],
        )
        sources = stored(
            source_stats.withColumn("unseen", _smoothed_share(lit(0), "total"))
        )

        shares = _smoothed_share(col("count"), "total").alias("p"), _smoothed_share(
            col("lang_count"), "lang_total"
        ).alias("q")
        return cls(
            lookup(vocab_counts, sources, GROUP, ["term"]).select(
                *GROUP, "term", "count", *shares
            ),
            sources,
        )

    def telling_terms(self, limit: int = 10) -> DataFrame:
        """Return each source's most overrepresented terms relative to its language: ``term``, ``value`` and ``rank``."""
        overrepresented = self.terms.filter("p > q").selectExpr(
            *GROUP, "term", "(p - q) * (p - q) DIV (p + q) AS value"
        )
        return top_n_per_key(overrepresented, GROUP, [desc("value"), "term"], limit)

    def distances(self) -> DataFrame:
        """Return each source's distance ``value`` to every ``other`` source in its language; ``rank`` 1 is the farthest.

        Each task processes one tile and returns only partial sums, which avoids materializing source pairs per term.
        """
        grid = self.sources.withColumns(
            {
                "bands": ceil(col("n_sources") / _BAND_SOURCES),
                "shards": greatest(ceil(col("n_terms") / _SHARD_TERMS), lit(1)),
            }
        )
        shares = lookup(
            self.terms, grid.select(*GROUP, "bands", "shards"), GROUP, ["term"]
        )
        shares = _replicate_to_tiles(
            shares, pmod(xxhash64("term"), "shards"), "term", "p"
        )
        members = _replicate_to_tiles(
            grid, explode(expr("sequence(0, shards - 1)")), "band", "unseen", "n_terms"
        )
        tile_key = ["lang", "low_band", "high_band", "shard"]
        cogrouped = shares.groupBy(*tile_key).cogroup(members.groupBy(*tile_key))
        partial_sums = cogrouped.applyInArrow(
            _compare_tile, "lang string, source string, other string, value long"
        )
        pairs = partial_sums.groupBy(*GROUP, "other").agg(F.sum("value").alias("value"))
        farthest_first = Window.partitionBy(*GROUP).orderBy(desc("value"), "other")
        return pairs.withColumn("rank", row_number().over(farthest_first))


def audit(docs: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Union the distance and term reports. ``part`` is ``pair`` or ``term``; ``item`` is the other source or the term.

    Ties in ``value`` are broken by the item's UTF-8 byte order.
    """
    distributions = TermDistributions.of(docs, min_documents)
    pairs = distributions.distances().selectExpr(
        *GROUP, "'pair' AS part", "other AS item", "value", "rank"
    )
    return pairs.union(
        distributions.telling_terms(top_terms).selectExpr(
            *GROUP, "'term'", "term", "value", "rank"
        )
    )


def _group_columns() -> list[Column]:
    return [coalesce(col(name).cast("string"), lit("")).alias(name) for name in GROUP]


def _smoothed_share(count: Column, total: str) -> Column:
    """Return a smoothed probability in parts per billion, at least 1. Uses a decimal to avoid 64-bit overflow."""
    scaled = (count + _PSEUDO_COUNT).cast("decimal(19, 0)") * _WHOLE
    return 1 + call_function(
        "div", scaled, greatest(col(total) + _PSEUDO_COUNT * col("n_terms"), lit(1))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group_ids: dict[tuple[str, str], int] = {}
    buffer: list[pa.RecordBatch] = []

    def aggregate_buffer() -> list[pa.RecordBatch]:
        by_term = pa.Table.from_batches(buffer).group_by(
            ["group", "term"], use_threads=False
        )
        sums = by_term.aggregate([("count", "sum"), ([], "count_all")]).sort_by("group")
        key_columns = [
            pa.array(values, pa.string()).take(sums["group"])
            for values in zip(*group_ids)
        ]
        columns = [*key_columns, sums["term"], sums["count_sum"], sums["count_all"]]
        return pa.table(columns, [*GROUP, "term", "count", "documents"]).to_batches(
            100_000
        )

    for chunk in chunk_batches(batches):
        doc_group_ids = []
        sizes = []
        terms = []
        counts = []
        for lang, source, text in zip(*chunk.to_pydict().values()):
            frequencies = Counter(text.translate(_LOWER_OR_BLANK).split())
            doc_group_ids.append(group_ids.setdefault((lang, source), len(group_ids)))
            sizes.append(len(frequencies))
            terms.extend(frequencies)
            counts.extend(frequencies.values())
        columns = [
            np.int32(doc_group_ids)[group_indices(sizes)],
            pa.array(terms, pa.binary()),
            pa.array(counts, pa.int64()),
        ]
        buffer.append(pa.record_batch(columns, ["group", "term", "count"]))
        if sum(map(len, buffer)) + len(group_ids) >= _HELD_COUNTS:
            yield from aggregate_buffer()
            group_ids, buffer = {}, []
    if buffer:
        yield from aggregate_buffer()


def _replicate_to_tiles(df: DataFrame, shard: Column, *columns: str) -> DataFrame:
    """Replicate each row to every tile that pairs its source's band with a band of the same language."""
    banded = df.withColumn("shard", shard).withColumn(
        "band", pmod(xxhash64("source"), "bands")
    )
    replicated = banded.withColumn("met", explode(expr("sequence(0, bands - 1)")))
    band_exprs = "least(band, met) AS low_band", "greatest(band, met) AS high_band"
    return replicated.selectExpr(*GROUP, *band_exprs, "shard", *columns)


def _compare_tile(
    tile: tuple[pa.Scalar, ...], shares: pa.Table, members: pa.Table
) -> pa.Table:
    """Compute one tile's contribution to the pairwise distances between its sources.

    Shard 0 adds a baseline that treats the whole vocabulary as unseen by both sources in a pair. Each source then adds
    a correction for only the terms it uses. A term used by both is corrected once, by the source with the lower index.
    """
    lang, low_band, high_band, shard = (part.as_py() for part in tile)
    names = members["source"].combine_chunks()
    unseen = members["unseen"].to_numpy()
    bands = members["band"].to_numpy()
    terms = shares["term"].combine_chunks().dictionary_encode()
    share_matrix = np.tile(unseen, (len(terms.dictionary), 1))
    share_matrix[
        terms.indices.to_numpy(), pc.index_in(shares["source"], names).to_numpy()
    ] = shares["p"].to_numpy()

    pair_mask = (
        ~np.eye(len(names), dtype=bool)
        if low_band == high_band
        else bands[:, None] != bands
    )
    baseline = _triangular_discrimination(unseen[:, None], unseen)
    corrections = np.zeros_like(baseline)
    for source, others in enumerate(map(np.flatnonzero, pair_mask)):
        observed = share_matrix[share_matrix[:, source] != unseen[source]]
        deltas = (
            _triangular_discrimination(observed[:, [source]], observed[:, others])
            - baseline[source, others]
        )
        corrections[source, others] = deltas.sum(
            axis=0, where=(observed[:, others] == unseen[others]) | (source < others)
        )

    values = (
        corrections
        + corrections.T
        + baseline * (members["n_terms"][0].as_py() if shard == 0 else 0)
    )
    left, right = np.nonzero(pair_mask)
    columns = [
        pa.array([lang] * len(left), pa.string()),
        names.take(left),
        names.take(right),
        values[left, right],
    ]
    return pa.table(columns, [*GROUP, "other", "value"])


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
