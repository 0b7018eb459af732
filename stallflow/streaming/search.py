"""Streaming jobs that ingest searches and maintain category lists, the search feed, client sessions and recommendations."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    inline,
    lit,
    lower,
    sort_array,
    struct,
)

from stallflow import topic_names
from stallflow.functions.columns import empty_dataframe, collect_single_row
from stallflow.functions.times import add_seconds, step_start
from stallflow.operators import categories, clients, intake, recommendations
from stallflow.operators.sizing import materialize_if_large, repartition_if_needed
from stallflow.sources.scratch import materialize
from stallflow.sources.stored import (
    AppendTable,
    MergeTable,
    ProcessedEventTracker,
    UpsertTable,
)
from stallflow.sources.substring_index import SubstringIndex
from stallflow.sources.tables import TableLoader
from stallflow.sources.workspace import Workspace
from stallflow.streaming.job import StreamJob


class SearchIngestion(StreamJob):
    """Publishes each valid single-term search once, as JSON keyed by client. Rejected searches go to ``refused``."""

    def __init__(self, workspace: Workspace, topic: str = topic_names.SEARCHES):
        super().__init__(workspace, "search_intake")
        self.topic = topic
        self.refused = AppendTable(
            self.tables / "refused", "seq bigint, ts timestamp, status string"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.publish(
            intake.build_search_records(
                intake.validate_searches(repartition_if_needed(batch)), self.topic
            ),
            batch_id,
        )
        self.refused.append(
            intake.validate_searches(batch).filter(col("status") != intake.ACCEPTED),
            batch_id,
        )


class KeywordSearchIngestion(StreamJob):
    """Publishes each valid keyword search once, as framed Avro keyed by client."""

    def __init__(self, workspace: Workspace, topic: str = topic_names.SEARCHES):
        super().__init__(workspace, "keyword_search_intake")
        self.topic = topic

    def process(self, batch: DataFrame, batch_id: int) -> None:
        validated = intake.validate_keyword_searches(repartition_if_needed(batch))
        self.publish(
            intake.build_keyword_search_records(validated, self.topic), batch_id
        )


class CategoryTable(StreamJob):
    """Maintains the product names and counts per category.

    The lists are stored in ``pages``, keyed by category and time. A batch upserts only the pages it changed, so long
    lists are never rewritten in full, and late-arriving products are inserted in event-time order.
    """

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, "category_table")
        self.pages = MergeTable(
            self.tables / "pages",
            categories.TIME_PAGE_SCHEMA,
            categories.merged_time_pages,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return categories.build_listings(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.pages.upsert(categories.build_time_pages(batch), batch_id)

    def table(self) -> DataFrame:
        """Return every category with its full product list."""
        return categories.build_table_from_time_pages(self.pages.read())

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows changed by a batch, as of the end of that batch."""
        changed_categories = (
            self.pages.read_batch(batch_id).select("category").distinct()
        )
        return categories.build_table_from_time_pages(
            self.pages.read(through=batch_id, only=changed_categories)
        )


class SearchFeed(StreamJob):
    """Resolves each search once against its category as of the search time, and appends the result to ``feed``.

    The product history is pre-aggregated by hour to avoid rescanning it for every batch. Only products from the hour
    of the batch's earliest search onwards are processed individually.
    """

    def __init__(self, workspace: Workspace, products: TableLoader):
        super().__init__(workspace, "search_feed")
        self.products = products
        self.feed = AppendTable(self.tables / "feed", categories.SEARCH_RESULT_SCHEMA)
        self._hourly_gains = MergeTable(
            self.tables / "hourly_gains",
            categories.CATEGORY_DELTA_SCHEMA,
            categories.summed_gains,
        )
        self._summed = ProcessedEventTracker(self.tables / "summed_products")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return intake.get_accepted_searches(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deltas = categories.gains(self.products())
        first_hour, max_ts = map(
            lit, collect_single_row(batch.agg(F.min(_hour_start()), F.max("ts")))
        )
        self._sum_up(deltas, col("ts") < first_hour)
        prior_deltas = self._hourly_gains.read_unmerged().filter(col("ts") < first_hour)
        baseline = categories.summed_gains(
            prior_deltas.withColumn("ts", add_seconds(first_hour.cast("timestamp"), -1))
        )
        recent = deltas.filter(col("ts").between(first_hour, max_ts))
        self.feed.append(
            categories.resolve_searches_as_of(
                batch, materialize_if_large(baseline).unionByName(recent)
            ),
            batch_id,
        )

    def lists_of(self, client_id: str) -> DataFrame:
        """Return a client's search results with the full product lists as of each search."""
        return categories.with_product_lists(
            self.feed.read().filter(col("client_id") == client_id), self.products()
        )

    def _sum_up(self, deltas: DataFrame, condition: Column) -> None:
        """Add unprocessed deltas matching ``condition`` to the hourly aggregates, finishing any interrupted batch first."""
        for batch_id in count(self._hourly_gains.next_batch()):
            if (
                batch_id not in self._summed.batches()
                and self._summed.untaken(deltas).filter(condition).isEmpty()
            ):
                return
            new_deltas = self._summed.take(deltas, batch_id, condition)
            self._hourly_gains.upsert(
                categories.summed_gains(new_deltas.withColumn("ts", _hour_start())),
                batch_id,
            )


class ClientSessions(StreamJob):
    """Maintains each client's session times and request counters in ``sessions``. Sessions never expire."""

    output_mode = "update"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, "client_sessions")
        self.sessions = UpsertTable(
            self.tables / "sessions", clients.SESSION_SCHEMA, ["client_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clients.sessions(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Spark commits a partition's state only once the partition is consumed, so a replayed batch must be consumed too.
        if batch_id in self.sessions.batches():
            batch.write.format("noop").mode("append").save()
        self.sessions.upsert(batch, batch_id)


class StreamingRecommender(StreamJob):
    """Updates each client's top keyword recommendations as searches arrive, and publishes the lists that changed.

    The state holds search counts per client and word, and match counts per word and product name, which is far smaller
    than storing every score. The lists of the clients in a batch are recomputed from this state, so a product that
    dropped out of a list re-enters with its full count. A product's text is scanned in full once, on arrival. For a new
    word, only the existing products that an n-gram index returns as candidates are scanned.

    Matches for high-fanout words (see :func:`~stallflow.operators.recommendations.find_high_fanout_words`) would be
    larger than the product data itself, so they are not stored. A batch containing a client who has searched for such
    a word scans the product texts instead.
    """

    def __init__(
        self,
        workspace: Workspace,
        products: TableLoader,
        topic: str = topic_names.RECOMMENDATIONS,
        limit: int = recommendations.LIST_LENGTH,
    ):
        super().__init__(workspace, "live_recommendations")
        self.products = products
        self.topic = topic
        self.limit = limit
        self._word_counts = MergeTable(
            self.tables / "word_counts",
            "client_id string, spelling string, times bigint",
            lambda df: df.groupBy("client_id", "spelling").agg(
                F.sum("times").alias("times")
            ),
        )
        self._words = AppendTable(self.tables / "words", "spelling string")
        self._searched = ProcessedEventTracker(self.tables / "searched_products")
        self._index = SubstringIndex(
            self.tables / "product_index",
            "seq bigint, name string, description string, tags array<string>",
            lower(concat_ws(" ", "description", "tags")),
        )
        self._matches = MergeTable(
            self.tables / "matches",
            "word string, product_name string, match_count bigint",
            lambda df: df.groupBy("word", "product_name").agg(
                F.sum("match_count").alias("match_count")
            ),
        )
        self._lists = UpsertTable(
            self.tables / "lists",
            f"client_id string, best array<struct<{recommendations.ENTRY}>>",
            ["client_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return intake.get_accepted_keyword_searches(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_counts = self._word_counts.upsert(
            recommendations.word_counts(batch), batch_id
        )
        client_ids = batch_counts.select("client_id").distinct()
        word_counts = materialize(
            self._word_counts.read(through=batch_id, only=client_ids)
        )
        top_products = self._matches_for(word_counts, batch_id).best(
            word_counts, self.limit
        )
        entries = collect_list(
            struct("rank", "product_name", "match_count", "matched_words")
        )
        lists = self._lists.upsert(
            top_products.groupBy("client_id").agg(sort_array(entries).alias("best")),
            batch_id,
        )
        changed = lists.join(
            self._lists.read(through=batch_id - 1, only=client_ids),
            lists.columns,
            "left_anti",
        )
        self.publish(
            recommendations.build_recommendation_records(
                _explode_recommendations(changed), self.topic
            ),
            batch_id,
        )

    def served(self) -> DataFrame:
        """Return every client's current recommendations, one row per recommendation."""
        return _explode_recommendations(self._lists.read())

    def _matches_for(
        self, word_counts: DataFrame, batch_id: int
    ) -> recommendations.KeywordMatches:
        """Return the matches for the words in ``word_counts``. Words that no batch has stored count as high-fanout."""
        products = self.products()
        new_products = self._searched.take(products, batch_id)
        unstored = recommendations.exclude_words(
            word_counts, self._words.read(batch_id - 1)
        )
        low_fanout = recommendations.exclude_words(
            unstored, recommendations.find_high_fanout_words(unstored, products)
        )
        self._match(
            self._words.append(low_fanout.select("spelling").distinct(), batch_id),
            new_products,
            batch_id,
        )
        return recommendations.KeywordMatches(
            self._matches.read(
                batch_id,
                only=word_counts.select(lower("spelling").alias("word")).distinct(),
            ),
            materialize(
                recommendations.exclude_words(word_counts, self._words.read(batch_id))
                .select("spelling")
                .distinct()
            ),
            self._searched.taken(products, batch_id),
        )

    def _match(
        self, new_words: DataFrame, new_products: DataFrame, batch_id: int
    ) -> None:
        """Match all stored words against new products and new words against existing products, and upsert the results."""
        match_inputs = [(self._words.read(batch_id), new_products)]
        if batch_id > 0 and not new_words.isEmpty():
            match_inputs.append(
                (new_words, self._earlier_candidates(new_words, batch_id))
            )
        matches = empty_dataframe(self.workspace.spark, self._matches.schema)
        for words, products in match_inputs:
            if not words.isEmpty() and not products.isEmpty():
                matches = matches.union(
                    recommendations.keyword_matches(words, products).select(
                        *matches.columns
                    )
                )
        self._matches.upsert(matches, batch_id)

    def _earlier_candidates(self, words: DataFrame, batch_id: int) -> DataFrame:
        """Return products from earlier batches that may match ``words``. Products are indexed lazily, on first lookup."""
        for prior_batch_id in range(self._index.next_batch(), batch_id):
            self._index.add(
                self._searched.take(self.products(), prior_batch_id).filter(
                    "size(tags) > 0"
                ),
                prior_batch_id,
            )
        return materialize_if_large(
            self._index.candidates(words.selectExpr("spelling AS needle"), batch_id - 1)
        )


def _hour_start() -> Column:
    return step_start("ts", 3600)


def _explode_recommendations(lists: DataFrame) -> DataFrame:
    return lists.select("client_id", inline("best"))
