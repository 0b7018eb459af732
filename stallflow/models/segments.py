"""Behavioural segmentation: k-means clustering on each client's distribution of searches across categories."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    count,
    desc,
    expr,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from stallflow.models.interactions import index_categories
from stallflow.operators.ordered import top_n_per_key
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import lookup
from stallflow.sources.scratch import materialize

_CLIENTS_PER_TASK = 100_000
_NUM_TOP_CATEGORIES = 3


@dataclass(frozen=True)
class Segmentation:
    """Client segments. ``members`` holds each client's ``segment``, ``searches`` and ``profile`` of category shares."""

    members: DataFrame

    @classmethod
    def fit(
        cls,
        interactions: DataFrame,
        num_segments: int = 8,
        min_searches: int = 3,
        seed: int = 0,
    ) -> "Segmentation":
        profiles_df = materialize(
            _build_profiles(materialize_if_large(interactions)).filter(
                col("searches") >= min_searches
            )
        )
        profile_hash = xxhash64("profile")
        distinct_hashes = sorted(
            row[0]
            for row in profiles_df.select(profile_hash)
            .distinct()
            .take(num_segments + 1)
        )
        if len(distinct_hashes) <= num_segments or num_segments == 1:
            profile_index = (
                array_position(lit(distinct_hashes).cast("array<bigint>"), profile_hash)
                - 1
            )
            return cls(
                profiles_df.withColumn(
                    "segment", (profile_index % num_segments).cast("int")
                )
            )
        num_clients, max_category_index = profiles_df.agg(
            count("*"), F.max(array_max("profile.number"))
        ).first()
        features_df = profiles_df.withColumn(
            "features", _as_sparse_vector(max_category_index + 1)
        )
        # KMeans samples its initial centroids per partition, so fix the partitioning and row order for reproducibility.
        partitioned_df = features_df.repartition(
            1 + num_clients // _CLIENTS_PER_TASK, "client_id"
        ).sortWithinPartitions("client_id")
        kmeans_model = KMeans(
            k=num_segments, seed=seed, maxIter=40, tol=1e-3, predictionCol="segment"
        ).fit(partitioned_df)
        return cls(materialize(kmeans_model.transform(features_df).drop("features")))

    def assignments(self) -> DataFrame:
        """Return each client's segment and its squared Euclidean ``distance`` from the segment centroid."""
        centroids_df = materialize_if_large(self._centres())
        norms_df = centroids_df.groupBy("segment").agg(
            expr("sum(mean_share * mean_share) AS norm")
        )
        centroids_with_norms_df = materialize_if_large(
            centroids_df.join(norms_df, "segment")
        )
        joined_df = lookup(
            self._shares(),
            centroids_with_norms_df,
            ["segment", "category"],
            ["client_id"],
        )
        return joined_df.groupBy("client_id", "searches", "segment").agg(
            expr(
                "greatest(max(norm) + sum(share * (share - 2 * mean_share)), 0) AS distance"
            )
        )

    def centres(self) -> DataFrame:
        """Return the centroids, one row per segment and category, with each segment's size and top categories."""
        centroids_df = materialize_if_large(self._centres())
        top_categories_df = top_n_per_key(
            centroids_df,
            ["segment"],
            [desc("mean_share"), "category"],
            _NUM_TOP_CATEGORIES,
        )
        leading_categories = sort_array(collect_list(struct("rank", "category")))[
            "category"
        ].alias("leading_categories")
        return centroids_df.join(
            top_categories_df.groupBy("segment").agg(leading_categories), "segment"
        )

    def _shares(self) -> DataFrame:
        return self.members.select(
            "client_id", "searches", "segment", inline("profile")
        )

    def _centres(self) -> DataFrame:
        segment_sizes_df = self.members.groupBy("segment").agg(
            count("*").alias("clients")
        )
        share_sums_df = (
            self._shares()
            .groupBy("segment", "category")
            .agg(F.sum("share").alias("share"))
        )
        return share_sums_df.join(segment_sizes_df, "segment").selectExpr(
            "segment", "clients", "category", "share / clients AS mean_share"
        )


def _build_profiles(interactions: DataFrame) -> DataFrame:
    indexed_df = lookup(
        interactions, index_categories(interactions), ["category"], ["client_id"]
    )
    clients_df = indexed_df.groupBy("client_id").agg(
        F.sum("searches").alias("searches"),
        sort_array(collect_list(struct("number", "category", "searches"))).alias(
            "profile"
        ),
    )
    shares = transform(
        "profile",
        lambda entry: entry.withField("share", entry["searches"] / col("searches")),
    )
    return clients_df.withColumn(
        "profile", transform(shares, lambda entry: entry.dropFields("searches"))
    )


def _as_sparse_vector(dimensions: int) -> Column:
    """Convert ``profile`` to a sparse vector by parsing its ``VectorUDT`` layout from JSON, as no built-in does so."""
    vector_struct = expr(
        f"struct(0 AS type, {dimensions:d} AS size, profile.number AS indices, profile.share AS values)"
    )
    return from_json(
        to_json(struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
