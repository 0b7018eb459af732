"""PageRank over the word co-occurrence graph, where two words share an edge if they appear in the same search.

A search of n words implies O(n^2) edges, so edges are never materialized. Searches with the same words are grouped
into one basket, and the random walk runs on the bipartite word-basket graph, keeping the cost linear in the input size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stallflow.operators.sizing import (
    input_bytes,
    materialize_if_large,
    target_task_count,
)
from stallflow.operators.skew import (
    SLICE_COLUMN,
    HotKeySplits,
    fan_out,
    find_hot_keys,
    lookup,
)
from stallflow.sources.scratch import materialize

_ITERATIONS_PER_CHECK = 5

# With a small damping factor, the error reaches floating-point precision in far fewer checks than this.
_MAX_CONVERGENCE_CHECKS = 20

# A shuffled hash join can't spill, so it is only used when the stored input size per task is below this threshold.
_HASHED_BYTES = 16 << 20


def rank_words(
    searches: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each lowercased word with its ``neighbours`` count and PageRank ``score``, within relative ``tolerance``."""
    if not 0 <= damping < 1:
        raise ValueError("the walk only settles if damping is at least 0 and below 1")
    basket_words = materialize(_explode_baskets(searches))
    connected_words = basket_words.filter("size > 1")
    words = materialize(
        basket_words.select("word")
        .distinct()
        .join(_count_neighbours(connected_words), "word", "left")
        .join(_visits(connected_words, damping, tolerance), "word", "left")
        .fillna({"neighbours": 0, "visits": 1.0})
    )
    # This is the sum of the exact solution, so normalizing by it introduces no additional error.
    total_visits = words.agg(
        F.sum(when(col("neighbours") > 0, 1 / (1 - damping)).otherwise(1.0))
    ).scalar()
    return words.select(
        "word", "neighbours", (col("visits") / total_visits).alias("score")
    )


def _explode_baskets(searches: DataFrame) -> DataFrame:
    words = sort_array(
        array_distinct(transform("search_words", lambda word: lower(word)))
    )
    grouped = searches.select(words.alias("words"), "seq").groupBy("words")
    baskets = grouped.agg(F.min("seq").alias("basket"), count("*").alias("weight"))
    return baskets.select(
        "basket", "weight", size("words").alias("size"), explode("words").alias("word")
    )


def _count_neighbours(basket_words: DataFrame) -> DataFrame:
    """Count the distinct neighbours of each word.

    The count for a word's largest basket (``home``) comes from the basket size. Additional neighbours from its other
    baskets are counted with 64-bit bitmaps of word IDs. Words that share a largest basket get consecutive IDs, which
    keeps the bitmaps of long searches dense.
    """
    largest_baskets = materialize(
        basket_words.groupBy("word")
        .agg(F.max(struct("size", "basket")).alias("largest"))
        .orderBy("largest", "word")
        .selectExpr(
            "word",
            "largest.basket AS home",
            "largest.size - 1 AS at_home",
            "monotonically_increasing_id() id",
        )
    )
    with_ids = materialize_if_large(
        lookup(basket_words, largest_baskets, ["word"], ["basket"]).select(
            "basket", "id", "home"
        )
    )
    by_block = with_ids.groupBy("basket", expr("id DIV 64").alias("block"))
    bitmaps = materialize_if_large(
        by_block.agg(expr("bit_or(shiftleft(1L, int(id % 64))) AS bits"))
    )
    other_bitmaps = fan_out(
        with_ids.filter("basket != home"), bitmaps, "basket", "id", "block"
    )
    merged_bitmaps = other_bitmaps.groupBy("id", "home", "block").agg(
        bit_or("bits").alias("met")
    )
    joined = merged_bitmaps.join(
        bitmaps.withColumnRenamed("basket", "home"), ["home", "block"], "left"
    )
    extra_counts = joined.groupBy("id").agg(
        expr("sum(bit_count(met & ~zeroifnull(bits))) AS count")
    )
    return largest_baskets.join(extra_counts, "id", "left").selectExpr(
        "word", "at_home + zeroifnull(count) AS neighbours"
    )


def _visits(basket_words: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Solve ``visits = 1 + damping * inflow``, where each word sends ``flow = visits / degree`` along each edge.

    The graph is undirected, so second-order Richardson iteration (momentum) converges, in a third as many iterations.
    """
    # A zero-weight self-loop basket carries each word's last two values through an iteration, which saves a join.
    words = basket_words.select("word").distinct()
    self_loops = words.selectExpr(
        "word", "word AS owner", "0 AS basket", "0 AS weight", "1 AS size"
    )
    edges = materialize(
        basket_words.withColumn("owner", lit("")).unionByName(self_loops)
    )
    hot_keys = find_hot_keys(edges, ["word"], ["basket"])
    word_count, total_degree = edges.selectExpr(
        "count_if(weight = 0)", "sum(weight * (size - 1))"
    ).first()
    initial_flow = lit(word_count / (1 - damping) / (total_degree or 1))
    state = edges.filter("weight = 0").select(
        "word", initial_flow.alias("flow"), initial_flow.alias("last_flow")
    )

    for _ in range(math.ceil(_MAX_CONVERGENCE_CHECKS / math.sqrt(1 - damping))):
        for _ in range(_ITERATIONS_PER_CHECK):
            state = _run_iteration(edges, hot_keys, state, damping)
        state = materialize(state)
        if _relative_error_bound(state, damping) <= tolerance:
            return state.selectExpr("word", "last_flow * degree AS visits")
    raise ArithmeticError(
        f"the walk did not settle within a relative error of {tolerance}"
    )


def _run_iteration(
    edges: DataFrame, hot_keys: HotKeySplits | None, state: DataFrame, damping: float
) -> DataFrame:
    """Propagate flow from words to baskets and back once.

    Both joins reuse the partitioning of their aggregated right side, and consecutive iterations reuse the edge shuffle.
    """
    basket_keys = ["basket", "owner"]
    join_hint = (
        "shuffle_hash"
        if input_bytes(edges) < _HASHED_BYTES * target_task_count(edges.sparkSession)
        else "merge"
    )
    if hot_keys is None:
        edge_flows = edges.join(state.hint(join_hint), "word")
    else:
        edge_flows = (
            hot_keys.sliced(edges)
            .fillna(0)
            .join(
                hot_keys.replicated(state).fillna(0).hint(join_hint),
                ["word", SLICE_COLUMN],
            )
        )
    basket_flows = edge_flows.groupBy(*basket_keys).agg(
        F.sum("flow").alias("flow"), F.sum("last_flow").alias("last_flow")
    )
    word_flows = (
        edges.join(basket_flows.hint(join_hint), basket_keys)
        .groupBy("word")
        .agg(
            expr("sum(weight * (size - 1)) AS degree"),
            expr("sum(if(weight = 0, flow, 0)) AS flow"),
            expr("sum(if(weight = 0, last_flow, 0)) AS last_flow"),
            expr(
                "sum(weight * flow) - sum(weight) * sum(if(weight = 0, flow, 0)) AS inflow"
            ),
        )
    )
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    target_flow_sql = f"(1 + {damping}d * inflow) / degree"
    return word_flows.selectExpr(
        "word",
        "degree",
        f"last_flow + {momentum}d * ({target_flow_sql} - last_flow) AS flow",
        "flow AS last_flow",
        f"abs({target_flow_sql} - flow) AS residual",
    )


def _relative_error_bound(state: DataFrame, damping: float) -> float:
    """Return the tighter of two residual-based upper bounds on the relative error of every ``last_flow``."""
    stats = state.selectExpr(
        "max(residual * degree)", "max(residual)", "min(last_flow)"
    )
    max_visit_residual, max_flow_residual, min_flow = stats.first()
    if max_visit_residual is None:
        return 0.0
    flow_error = max_flow_residual / (1 - damping)
    return (
        min(max_visit_residual, flow_error / (min_flow - flow_error))
        if min_flow > flow_error
        else max_visit_residual
    )
