"""A persistent, incrementally built full-text search index over the JSON documents of a topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, isnotnull, isnull, when

from stallflow.functions import json_values as J
from stallflow.functions.columns import with_column_once
from stallflow.operators import decoding, postings
from stallflow.operators.ordered import top_n_per_key, running_count, running
from stallflow.operators.postings import IndexStats
from stallflow.operators.sizing import materialize_if_large, repartition_if_needed
from stallflow.operators.skew import lookup
from stallflow.operators.topic_logs import deduplicate_records
from stallflow.sources.bucketed import BucketedTable
from stallflow.sources.scratch import materialize, scratch_scope
from stallflow.sources.stored import AppendTable
from stallflow.sources.workspace import Workspace
from stallflow.streaming.job import ConsumedOffsets, StreamJob

# Searchable product fields: strings and arrays of strings.
PRODUCT_TEXT_FIELDS = ("name", "category", "brand", "filtered_description")
PRODUCT_ARRAY_FIELDS = ("tags",)

_RECORD_SCHEMA = """
    number bigint, topic string, partition_id int, record_offset bigint, doc_id string, product_id string, name string,
    document string, undecodable binary"""


class TextIndex(StreamJob):
    """An inverted index with one segment per load, each bucketed by word. Run it on a stream or call :meth:`load`.

    A load writes its new records, then their postings, and finally the index statistics, which commit the segment.
    Searches see only committed segments, so an interrupted load leaves the index unchanged and the next load completes it.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str = "text_index",
        text_fields: Sequence[str] = PRODUCT_TEXT_FIELDS,
        array_fields: Sequence[str] = PRODUCT_ARRAY_FIELDS,
    ):
        super().__init__(workspace, name)
        self.texts = text_fields
        self.lists = array_fields
        self.postings = BucketedTable(
            self.tables / "postings", postings.POSTING_BLOCK, ["word"]
        )
        self._records = BucketedTable(
            self.tables / "records", _RECORD_SCHEMA, ["number"]
        )
        self._loaded = ConsumedOffsets(self.tables / "loaded_offsets")
        self._totals = AppendTable(self.tables / "totals", postings.TOTALS)
        self._known_totals = {-1: IndexStats()}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.load(batch)

    @scratch_scope()
    def load(self, log: DataFrame) -> None:
        """Index any offset range of a topic, skipping previously loaded records and null values."""
        if self._totals.next_batch() in self._records.batches():
            self._complete_segment()
        segment = self._totals.next_batch()
        non_null_records = log.filter("record_value IS NOT NULL")
        new_records = deduplicate_records(
            self._loaded.unconsumed(non_null_records, segment - 1), "record_value"
        )
        undecodable = when(isnull("document"), col("record_value"))
        records = materialize(
            decoding.with_document(new_records)
            .withColumn("undecodable", undecodable)
            .drop("record_value")
        )
        if not records.isEmpty():
            numbered = running(records, [], ["doc_id"], place=running_count())
            doc_number = col("place") + self._totals_after(segment - 1).last_number
            self._records.append(numbered.withColumn("number", doc_number), segment)
            self._complete_segment()

    def search(self, searches: DataFrame, limit: int = 10) -> DataFrame:
        """Return the top documents by BM25 for each distinct ``search_term``, among those containing any of its words.

        Results include the 1-based ``rank``, ``doc_id``, ``product_id``, ``name``, ``score`` and the term's ``total_hits``.
        Ties are broken by ``doc_id``. Only the buckets of the query words and of the top documents are read.
        """
        segment = self._totals.next_batch() - 1
        queries = materialize(postings.build_term_queries(searches))
        blocks = self.postings.read(
            segment, only=queries.select(explode("words").alias("word")).distinct()
        )
        hits = postings.find_top_documents(
            queries, blocks, self._totals_after(segment), limit
        )
        top_hits = materialize_if_large(hits.join(queries.drop("words"), "query"))
        documents = self._records.read_buckets(top_hits, segment).select(
            "number", "doc_id", "product_id", "name"
        )
        matched_documents = documents.join(
            top_hits.select("number").distinct(), "number", "left_semi"
        )
        order = [desc(F.round("score", postings.SCORE_DECIMALS)), "doc_id"]
        ranked = top_n_per_key(
            lookup(top_hits, matched_documents, ["number"], ["query"]),
            ["query"],
            order,
            limit,
        )
        return ranked.select(
            "search_term", "rank", "doc_id", "product_id", "name", "score", "total_hits"
        )

    def documents(self) -> DataFrame:
        """Return the searchable documents."""
        records = self._records.read(self._totals.next_batch() - 1)
        return records.filter("document IS NOT NULL").select(
            "doc_id", "product_id", "name", "document"
        )

    def quarantine(self) -> DataFrame:
        """Return the records whose value is not a JSON object."""
        invalid_df = self._records.read().filter("document IS NULL")
        return invalid_df.selectExpr(
            "topic", "partition_id", "record_offset", "undecodable AS record_value"
        )

    def _complete_segment(self) -> None:
        segment = self._totals.next_batch()
        records = self._records.read_batch(segment)
        previous_stats = self._totals_after(segment - 1)
        parsed = with_column_once(
            repartition_if_needed(records.select("number", "document")),
            "json",
            J.parse_strict("document"),
        )
        tokens = postings.tokenize_document(col("json"), self.texts, self.lists)
        tokenized = materialize(
            parsed.select("number", when(isnotnull("json"), tokens).alias("words"))
        )
        self.postings.append(postings.build_posting_blocks(tokenized, segment), segment)
        self._loaded.mark(records, segment)
        self._totals.append(previous_stats.plus(tokenized), segment)

    def _totals_after(self, segment: int) -> IndexStats:
        if segment not in self._known_totals:
            self._known_totals[segment] = IndexStats(
                *self._totals.read_batch(segment).first()
            )
        return self._known_totals[segment]
