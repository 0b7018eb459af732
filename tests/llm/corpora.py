"""Small test corpora with duplicates, shared passages and edge cases. All text is synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit, xxhash64

Doc = tuple[int | None, str | None]

# Names that the operators use for intermediate or output columns, and two that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "version",
    "set",
    "count",
    "result",
    "runs",
    "spans",
    "words",
    "kept",
    "score",
    "a.b",
    "x`y",
)

EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "Ünïcode ΣΑΣ no break 😀\x00\x0b tail"),
    (9007, "the same row is listed twice, and is long enough to matter\n" * 3),
    (9007, "the same row is listed twice, and is long enough to matter\n" * 3),
    (-5, "a negative id"),
    (None, "a row without an id"),
]


class TextGenerator:
    """Seeded random text generator for a synthetic language."""

    def __init__(
        self, seed: int = 0, syllables: str = "ba de ki lo mu né ra so ti vu"
    ) -> None:
        self.random = random.Random(seed)
        parts = syllables.split()
        self.vocabulary = [
            first + second + third
            for first in parts
            for second in parts
            for third in ["", *parts]
        ]

    def words(self, count: int) -> str:
        return " ".join(self.random.choices(self.vocabulary, k=count))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.words(1)
        return " ".join(words)


def table(spark: SparkSession, rows: Sequence[tuple], **dtypes: str) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(dtypes.items())
    }
    return spark.createDataFrame(pa.table(columns))


def make_corpus_df(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    """Create a corpus DataFrame with extra columns to test for column name collisions."""
    df = table(spark, docs, doc_id="int64", text="string")
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def sort_in_corpus_order(docs_df: DataFrame) -> list[Doc]:
    sorted_df = (
        docs_df.select("doc_id", "text")
        .distinct()
        .orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    )
    return [tuple(row) for row in sorted_df.collect()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def preserves_extra_columns(rows: list[dict], *overwritten_columns: str) -> bool:
    return all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )
