"""A persistent character n-gram index that finds candidate rows for a substring search without a full scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    explode,
    lit,
    regexp_extract_all,
    size,
    split,
    when,
    xxhash64,
)

from stallflow.functions.text import longest_item
from stallflow.operators.sizing import repartition_if_needed
from stallflow.operators.skew import fan_out
from stallflow.sources.bucketed import BucketedTable
from stallflow.sources.folder import Folder
from stallflow.sources.scratch import materialize

_NGRAM_LENGTH = 3


class SubstringIndex:
    """Indexes rows by the expression ``text``. ``schema`` must include a unique ``seq`` column.

    Each space-separated token of a search string can only occur within a single token (``chunk``) of a text. The index
    therefore has two levels: n-grams map to the relatively few distinct tokens, and tokens map to rows. This keeps it
    close to the size of a word index, whereas mapping n-grams directly to rows would take several times the size of
    the texts.
    """

    def __init__(self, folder: Folder, schema: str, text: Column):
        self.text = text
        self._rows = BucketedTable(folder / "rows", schema, ["seq"])
        self._holders = BucketedTable(
            folder / "holders", "chunk_id bigint, seq bigint", ["chunk_id"]
        )
        self._grams = BucketedTable(
            folder / "grams",
            "gram string, chunk_id bigint",
            ["gram"],
            lambda df: df.distinct(),
        )

    def next_batch(self) -> int:
        return self._grams.next_batch()

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Index a batch, or finish indexing it if an earlier attempt was interrupted."""
        token = explode(array_distinct(split(self.text, " "))).alias("chunk")
        stored = repartition_if_needed(self._rows.append(df, batch_id))
        tokens = stored.select("seq", token).withColumn("chunk_id", xxhash64("chunk"))
        self._holders.append(tokens, batch_id)
        ngrams = concat(
            *(_grams("chunk", length) for length in range(1, _NGRAM_LENGTH + 1))
        )
        self._grams.append(
            tokens.drop("seq")
            .distinct()
            .select("chunk_id", explode(ngrams).alias("gram")),
            batch_id,
        )

    def candidates(
        self, search_terms: DataFrame, through: int | None = None
    ) -> DataFrame:
        """Return the rows with a token that contains every n-gram of the longest token of some ``needle``.

        Each ``needle`` must contain a non-space character. The result includes every true match but may have false
        positives, which the caller must filter out.
        """
        anchors = search_terms.select(
            longest_item(split("needle", " ")).alias("anchor")
        ).distinct()
        ngrams = when(F.length("anchor") < _NGRAM_LENGTH, array("anchor")).otherwise(
            _grams("anchor", _NGRAM_LENGTH)
        )
        query_ngrams = materialize(
            anchors.select(
                "anchor", size(ngrams).alias("needed"), explode(ngrams).alias("gram")
            )
        )
        ngram_postings = self._grams.read(
            through, only=query_ngrams.select("gram").distinct()
        )
        ngram_matches = fan_out(
            query_ngrams, ngram_postings, "gram", "anchor", "chunk_id"
        )
        matched_tokens = (
            ngram_matches.groupBy("anchor", "needed", "chunk_id")
            .count()
            .filter("count = needed")
        )
        token_postings = self._holders.read(
            through, only=materialize(matched_tokens.select("chunk_id").distinct())
        )
        return self._rows.read(
            through, only=materialize(token_postings.select("seq").distinct())
        )


def _grams(text: str, length: int) -> Column:
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1))
