"""Sample sources to match target mixture weights using hierarchical token budgets.

The token budget is allocated top-down over domains, languages and sources. If a node can't fill its share, the
shortfall is redistributed to its siblings first, and only the remainder to its parent's siblings. Each source is then
sampled in seeded epochs until its budget is met. The text is never shuffled or sorted: a source's final, partial epoch
ends at a cutoff in the seeded hash order, which is located with a histogram.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from stallflow.functions.columns import translated
from stallflow.llm.corpus import (
    WORD_PATTERN,
    pack_rows,
    stored,
    unpack_rows,
    text_or_empty,
)
from stallflow.operators.skew import lookup

LEVELS = ["domain", "lang", "source"]
UNKNOWN = "unknown"

# Each source's hash space is split into 2 ** _RANGE_BITS buckets. Only the bucket containing the cutoff is sorted.
_RANGE_BITS = 12


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling a data mixture from a corpus.

    ``weights`` maps each of ``LEVELS`` to node weights relative to their siblings. The default weight is 1, and 0
    excludes a node. Sources missing from ``domains`` belong to ``other_domain``. The budget is ``tokens`` and defaults
    to the token count of the corpus. No source is read more than ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "web"
    tokens: int | None = None
    max_epochs: float = 1.0
    seed: int = 0

    def weight(self, level: str) -> Column:
        return _lookup_or_default(self.weights.get(level), col(level), 1).cast("double")


def sample_mixture(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with ``domain``, ``n_tokens``, ``epoch`` (0-based) and ``draw``.

    Sorting a source by epoch and draw gives its read order. Each source contributes the shortest prefix of that order
    that meets its budget, so it exceeds the budget by less than one document. Duplicate rows each count towards the
    budget, tie in the order and are sampled together. ``token_count`` defaults to the word count; documents with no
    tokens are never sampled. A null language or source is assigned to a node named ``unknown``.
    """
    rows = _assign_to_hierarchy(
        docs,
        mixture,
        (
            regexp_count(text_or_empty(), lit(WORD_PATTERN))
            if token_count is None
            else token_count
        ),
    )
    doc_sizes = stored(rows.drop("row"))
    budgets = allocate_source_budgets(
        stored(doc_sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"))),
        mixture,
    )
    epochs = stored(
        budgets.selectExpr(
            *LEVELS, "budget DIV tokens AS full_epochs", "budget % tokens AS rest"
        )
    )
    sampling_plan = stored(
        epochs.join(_cuts(doc_sizes, epochs, mixture.seed), LEVELS, "left")
    )

    in_partial_epoch = coalesce(
        _sampling_hash("full_epochs", mixture.seed) <= col("last_draw"), lit(False)
    )
    sampled = (
        lookup(rows, sampling_plan, LEVELS, ["identity"])
        .withColumn("times", col("full_epochs") + in_partial_epoch.cast("int"))
        .withColumn(
            "epoch", explode(when(col("times") > 0, sequence(lit(0), col("times") - 1)))
        )
    )
    return unpack_rows(
        sampled,
        "domain",
        "n_tokens",
        "epoch",
        draw=_sampling_hash("epoch", mixture.seed),
    )


def allocate_source_budgets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the sources that the mixture may sample from, with an integer ``budget`` column added.

    ``sources`` must have the ``LEVELS`` and ``tokens`` columns. The budgets sum to the mixture's budget, or to the
    total capacity of the sources if that is smaller.
    """
    total_budget = (
        sources.agg(F.sum("tokens")).first()[0]
        if mixture.tokens is None
        else mixture.tokens
    )
    eligible_sources = sources.filter(least(*map(mixture.weight, LEVELS)) > 0)
    capacity = F.sum(floor(col("tokens") * mixture.max_epochs)).alias("capacity")
    budgets = None
    for depth, level in enumerate(LEVELS):
        parent_keys = LEVELS[:depth]
        nodes = (
            eligible_sources.groupBy(*parent_keys, level)
            .agg(capacity)
            .withColumn("weight", mixture.weight(level))
        )
        nodes = (
            nodes.join(budgets, parent_keys)
            if parent_keys
            else nodes.withColumn("budget", lit(total_budget).cast("long"))
        )
        budgets = _allocate_to_children(nodes, parent_keys, level)
    return sources.join(budgets, LEVELS)


def _allocate_to_children(
    nodes: DataFrame, parent_keys: list[str], level: str
) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, capped at their capacities (water-filling).

    Children are ordered by capacity per unit of weight. Each position gives a candidate rate: the children before it
    get their full capacity, and the others share the remaining budget at that rate per unit of weight. The highest
    candidate rate is the one that spends the budget exactly.
    """
    budget = col("budget")
    capacity = col("capacity")
    weight = col("weight")
    sibling_window = Window.partitionBy(*parent_keys)
    saturation_window = sibling_window.orderBy(capacity / weight, level)
    preceding_capacity = F.sum(capacity).over(saturation_window) - capacity
    remaining_weight = F.sum(weight).over(
        sibling_window.orderBy((capacity / weight).desc(), desc(level))
    )
    remainder_window = sibling_window.orderBy(
        col("whole") == capacity, col("whole") - col("exact"), level
    )
    rounds_up = row_number().over(remainder_window) <= budget - F.sum("whole").over(
        sibling_window
    )
    return (
        nodes.withColumn("rate", (budget - preceding_capacity) / remaining_weight)
        .withColumn(
            "exact", least(capacity, weight * F.max("rate").over(sibling_window))
        )
        .withColumn("whole", floor("exact"))
        .select(
            *parent_keys,
            level,
            least(capacity, col("whole") + rounds_up.cast("int")).alias("budget")
        )
    )


def _assign_to_hierarchy(
    docs: DataFrame, mixture: Mixture, token_count: Column
) -> DataFrame:
    lang, source = (
        coalesce(col(name).cast("string"), lit(UNKNOWN)) for name in ("lang", "source")
    )
    rows = pack_rows(
        docs,
        _lookup_or_default(mixture.domains, source, mixture.other_domain).alias(
            "domain"
        ),
        lang.alias("lang"),
        source.alias("source"),
        xxhash64("doc_id", "text").alias("identity"),
        explode(array(token_count.cast("long"))).alias("n_tokens"),
    )
    return rows.filter("n_tokens > 0")


def _cuts(doc_sizes: DataFrame, epochs: DataFrame, seed: int) -> DataFrame:
    """Return the cutoff hash, ``last_draw``, for each source whose budget ends partway through an epoch."""
    partial_epoch_docs = lookup(doc_sizes, epochs, LEVELS, ["identity"]).filter(
        "rest > 0"
    )
    hashed = partial_epoch_docs.withColumn("draw", _sampling_hash("full_epochs", seed))
    hashed = hashed.withColumn("range", shiftright("draw", 64 - _RANGE_BITS))
    cutoff_buckets = stored(_find_budget_cutoff(hashed, "range"))
    cutoff_bucket_docs = hashed.drop("rest").join(cutoff_buckets, [*LEVELS, "range"])
    return _find_budget_cutoff(cutoff_bucket_docs, "draw").select(
        *LEVELS, col("draw").alias("last_draw")
    )


def _find_budget_cutoff(rows: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each source's cumulative token count reaches its budget, ``rest``.

    In the result, ``rest`` is the budget that remains to be spent at that value.
    """
    token_totals = rows.groupBy(*LEVELS, "rest", order_col).agg(
        F.sum("n_tokens").alias("here")
    )
    preceding_tokens = F.sum("here").over(
        Window.partitionBy(*LEVELS).orderBy(order_col)
    ) - col("here")
    return (
        token_totals.withColumn("rest", col("rest") - preceding_tokens)
        .filter("rest BETWEEN 1 AND here")
        .drop("here")
    )


def _sampling_hash(epoch_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), epoch_col, "identity")


def _lookup_or_default(
    mapping: Mapping[str, object] | None, key: Column, default: object
) -> Column:
    return coalesce(translated(key, mapping), lit(default)) if mapping else lit(default)
