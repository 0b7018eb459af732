"""Recommends categories that a client has not searched yet, by matrix factorization of implicit feedback."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    dense_rank,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from stallflow.models.interactions import index_categories
from stallflow.operators.sizing import repartition_if_needed
from stallflow.operators.skew import lookup
from stallflow.sources.scratch import materialize
from stallflow.sources.workspace import Workspace

NUM_RECOMMENDATIONS = 5

_CLIENT_BUCKETS = 4096
_RATINGS_PER_BLOCK = 100_000
_SCORED_CATEGORIES_SCHEMA = "array<struct<loss: double, category: string>>"


@dataclass(frozen=True)
class PreferenceModel:
    """A client's score for a category is the dot product of their ``features``.

    ``clients`` also holds the categories that each has ``seen``, and ``categories`` their ``number`` from 1.
    """

    clients: DataFrame
    categories: DataFrame

    @classmethod
    def fit(
        cls,
        interactions: DataFrame,
        factors: int = 8,
        iterations: int = 8,
        seed: int = 0,
    ) -> "PreferenceModel":
        """Learn by alternating least squares. Repeated searches raise the confidence in an interest."""
        ratings = materialize(_with_integer_ids(interactions))
        blocks = math.ceil(ratings.count() / _RATINGS_PER_BLOCK)
        if not blocks:
            return cls.popularity(interactions)
        learner = ALS(
            rank=factors,
            maxIter=iterations,
            regParam=1.0,
            alpha=3.0,
            implicitPrefs=True,
            userCol="client_number",
            itemCol="number",
            ratingCol="searches",
            numUserBlocks=blocks,
            numItemBlocks=math.isqrt(blocks),
            seed=seed,
        )
        fitted = learner.fit(ratings)
        clients = ratings.groupBy("client_id", "client_number").agg(
            collect_list("category").alias("seen")
        )
        categories = ratings.select("category", "number").distinct()
        return cls(
            clients.join(
                fitted.userFactors.toDF("client_number", "features"), "client_number"
            ).drop("client_number"),
            categories.join(fitted.itemFactors.toDF("number", "features"), "number"),
        )

    @classmethod
    def popularity(cls, interactions: DataFrame) -> "PreferenceModel":
        """The baseline, which scores a category by its number of clients, the same for everyone."""
        clients = interactions.groupBy("client_id").agg(
            collect_list("category").alias("seen")
        )
        sizes = interactions.groupBy("category").agg(
            array(F.count("*").cast("double")).alias("features")
        )
        categories = sizes.join(index_categories(interactions), "category")
        return cls(clients.withColumn("features", array(lit(1.0))), categories)

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> "PreferenceModel":
        return cls(
            workspace.load(f"{name}/clients"), workspace.load(f"{name}/categories")
        )

    def save(self, workspace: Workspace, name: str) -> "PreferenceModel":
        """Store the model and return it as stored."""
        return PreferenceModel(
            workspace.save(f"{name}/clients", self.clients),
            workspace.save(f"{name}/categories", self.categories),
        )

    def recommend(
        self, limit: int = NUM_RECOMMENDATIONS, page_size: int = 1000
    ) -> DataFrame:
        """Each client's best categories among those it has not seen. Ties go to the least category.

        Clients are scored in place, against one page of categories at a time, and keep their best so far.
        """
        clients = repartition_if_needed(self.clients).withColumn(
            "best", array().cast(_SCORED_CATEGORIES_SCHEMA)
        )
        for first in count(1, page_size):
            page = self.categories.filter(
                col("number").between(first, first + page_size - 1)
            ).toArrow()
            if page.num_rows:
                contenders = concat(
                    "best", _top_unseen_categories(page.sort_by("number"), limit)
                )
                clients = clients.withColumn(
                    "best", F.slice(sort_array(contenders), 1, limit)
                )
            if page.num_rows < page_size:
                break
            clients = materialize(clients)
        return clients.select("client_id", posexplode("best")).selectExpr(
            "client_id", "pos + 1 AS rank", "col.category", "-col.loss AS score"
        )


def count_hits(lists: DataFrame, later: DataFrame) -> DataFrame:
    """One row with the number of recommendations that their client went on to search for."""
    return lists.join(later, ["client_id", "category"], "left_semi").agg(F.count("*"))


def evaluate(
    lists: DataFrame,
    training: DataFrame,
    later: DataFrame,
    limit: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """How many later interests could have been foreseen, and how many the lists and the popularity baseline hold."""
    of_known_clients = later.join(
        training.select("client_id").distinct(), "client_id", "left_semi"
    )
    foreseeable = lookup(
        of_known_clients,
        training.select("category").distinct(),
        ["category"],
        ["client_id"],
        "inner",
    )
    test_pairs = foreseeable.join(training, ["client_id", "category"], "left_anti")
    baseline = PreferenceModel.popularity(training).recommend(limit)
    return test_pairs.agg(F.count("*").alias("test_pairs")).withColumns(
        {
            "model_hits": count_hits(lists, later).scalar(),
            "popularity_hits": count_hits(baseline, later).scalar(),
        }
    )


def _with_integer_ids(interactions: DataFrame) -> DataFrame:
    """The learner wants 32-bit ids. Clients are counted off within hash buckets, which needs no overall order."""
    bucket = pmod(xxhash64("client_id"), _CLIENT_BUCKETS)
    place = dense_rank().over(Window.partitionBy(bucket).orderBy("client_id"))
    by_client = interactions.withColumn(
        "client_number", (place * _CLIENT_BUCKETS + bucket).cast("int")
    )
    return lookup(
        by_client, index_categories(interactions), ["category"], ["client_id"]
    )


def _top_unseen_categories(page: pa.Table, limit: int) -> Column:
    """The best categories of a page that the row's client has not seen, with negated scores that sort them first."""
    names = page["category"].combine_chunks()
    factors = np.array(page["features"].to_pylist())

    def choose(features: pa.Array, seen: pa.Array) -> pa.Array:
        losses = -np.einsum(
            "cf,pf->cp",
            features.flatten().to_numpy().reshape(len(features), -1),
            factors,
        )
        places = pc.index_in(seen.flatten(), names).fill_null(-1).to_numpy()
        owners = np.repeat(np.arange(len(seen)), seen.value_lengths().to_numpy())
        losses[owners[places >= 0], places[places >= 0]] = np.inf
        order = np.argsort(losses, axis=1, kind="stable")[:, :limit]
        least = np.take_along_axis(losses, order, axis=1)
        unseen = np.isfinite(least)
        chosen = pa.StructArray.from_arrays(
            [least[unseen], names.take(order[unseen])], ["loss", "category"]
        )
        return pa.ListArray.from_arrays(
            np.append(0, unseen.sum(axis=1).cumsum()), chosen
        )

    return arrow_udf(choose, _SCORED_CATEGORIES_SCHEMA)("features", "seen")
