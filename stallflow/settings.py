"""Size thresholds that select between execution strategies. They never affect results.

Each can be overridden by setting its key in the Spark configuration.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Hot-key detection is skipped for inputs whose stored size is below this many bytes.
SMALL_INPUT_BYTES = IntSetting("spark.stallflow.smallInputBytes", 16 << 20)

# Minimum number of rows per slice when splitting a hot key.
MIN_SLICE_ROWS = IntSetting("spark.stallflow.minSliceRows", 100_000)

# Lists with up to this many entries, such as banned words, are inlined in the query plan.
MAX_INLINE_ENTRIES = IntSetting("spark.stallflow.inlineEntries", 2_000)

# Word lists for text matching are broadcast up to this many characters in total. Larger lists use a join.
MAX_BROADCAST_CHARS = IntSetting("spark.stallflow.broadcastCharacters", 3_000_000)

# Approximate number of rows per core in each backfill batch.
BACKFILL_ROWS_PER_CORE = IntSetting("spark.stallflow.backfillRowsPerCore", 2_000_000)

# CSV files larger than this are parsed in parallel, in splits of about this many bytes.
CSV_SPLIT_BYTES = IntSetting("spark.stallflow.csvSplitBytes", 16 << 20)
