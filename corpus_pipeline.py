"""Build a training mixture from raw documents: quality filtering, line dedup, near-dedup, decontamination and mixing.

Each stage takes the session, the previous stage's output, and the data directory, which also contains the ``labels``
and ``benchmark`` tables. All stages but the last preserve their input columns. Null, empty and duplicate rows are
handled as documented by each operator, and empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, octet_length

from stallflow.llm import (
    decontamination,
    line_dedup,
    mixing,
    near_duplicates,
    quality_rules,
)
from stallflow.llm.corpus import WORD_PATTERN, pack_rows, unpack_rows
from stallflow.llm.queries import TRAINING_MIXTURE
from stallflow.operators.sizing import repartition_if_needed
from stallflow.sources.scratch import new_scratch_folder, scratch_scope
from stallflow.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rule and all learned rules. Documents with null or empty text are dropped."""
    packed_df = pack_rows(repartition_if_needed(docs, "doc_id"), "doc_id", "text")
    rules = quality_rules.learn_rules(packed_df, read_table(spark, sf_dir, "labels"))
    return unpack_rows(
        quality_rules.apply_quality_rules(packed_df, rules).filter("kept")
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated line sequences, recompute ``n_chars``, and drop documents reduced to stubs.

    A document is a stub if it has no words left, or if it met the base rule's minimum word count and has now either
    fallen below it or lost a share of its bytes that reaches the near-duplicate similarity threshold. The next stage
    could no longer detect such a near-duplicate.
    """
    has_min_words = col("text").rlike(
        rf"\A(?:\s*+{WORD_PATTERN}+){{{quality_rules.MIN_WORDS}}}"
    )
    size_bytes = octet_length("text").cast("long")
    packed_df = pack_rows(
        docs,
        "doc_id",
        "text",
        has_min_words.alias("was_long"),
        size_bytes.alias("size_before"),
    )
    # The text is already a top-level column, so clear the redundant copy in the row struct.
    deduped_df = line_dedup.remove_repeated_lines(
        packed_df.withColumn("row", col("row").withField("text", lit("")))
    )
    is_mostly_duplicate = 100 * (
        col("size_before") - size_bytes
    ) >= near_duplicates.SimilarityConfig.percent * col("size_before")
    is_stub = ~col("text").rlike(WORD_PATTERN) | (
        col("was_long") & (is_mostly_duplicate | ~has_min_words)
    )
    filtered_df = deduped_df.filter((col("n_removed_lines") == 0) | ~is_stub)
    updated_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unpack_rows(filtered_df, "text", **updated_columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster with 80% five-word shingle similarity, and deduplicate identical rows."""
    return near_duplicates.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    packed_df = pack_rows(docs, "doc_id", "text")
    flagged_df = decontamination.with_contamination(
        packed_df, read_table(spark, sf_dir, "benchmark")
    )
    return unpack_rows(flagged_df.filter("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the mixture: one row per document and epoch, with ``domain``, ``n_tokens``, ``epoch`` and ``draw``."""
    return mixing.sample_mixture(docs, TRAINING_MIXTURE)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to the shared checkpoint directory and read back. Only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for stage_number, (name, stage) in enumerate(STAGES, 1):
            output_dir = new_scratch_folder(spark, name)
            if stage_number < len(STAGES):
                cleanup_stack.enter_context(output_dir.temporary())
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(output_dir.path)
            docs = spark.read.parquet(output_dir.path)
    return docs
