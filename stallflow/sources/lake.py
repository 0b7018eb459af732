"""A Parquet data lake partitioned by UTC date."""

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofmonth, make_date, month, year

from stallflow.functions.times import utc_date
from stallflow.sources.folder import Folder

DATE_PARTITION_COLUMNS = ("year", "month", "day")


class LakeTable:
    """A data lake table, partitioned as ``year=/month=/day=/commit=``.

    ``schema`` is the latest schema. Files written with earlier schemas remain readable: missing fields are read as
    null, and dropped fields are ignored.
    """

    def __init__(
        self, folder: Folder, schema: str, records_per_file: int | None = None
    ):
        self.folder = folder
        self.schema = schema
        self.records_per_file = records_per_file

    def append(self, df: DataFrame, commit_id: str, time_column: str = "ts") -> None:
        """Append rows partitioned by the date of ``time_column``, skipping dates that already have ``commit_id``."""
        event_date = utc_date(time_column)
        dated_df = df.withColumns(
            {
                "year": year(event_date),
                "month": month(event_date),
                "day": dayofmonth(event_date),
            }
        )
        # Rebalancing coalesces small date partitions into few files and splits large ones across many tasks.
        rebalanced_df = dated_df.hint("rebalance", *DATE_PARTITION_COLUMNS)
        with self.folder.staged(
            rebalanced_df,
            DATE_PARTITION_COLUMNS,
            maxRecordsPerFile=self.records_per_file or 0,
        ) as staging:
            for path in staging.partition_paths(DATE_PARTITION_COLUMNS):
                target = self.folder / path / f"commit={commit_id}"
                if not target.exists():
                    (staging / path).move_to(target)

    def append_missing(
        self, df: DataFrame, key_column: str, time_column: str = "ts"
    ) -> None:
        """Append rows whose ``key_column`` value is not in the table yet. This also completes an interrupted run."""
        if self.has_days():
            df = df.join(self.read().select(key_column), key_column, "left_anti")
        self.append(df, uuid.uuid4().hex, time_column)

    def has_days(self) -> bool:
        """Return whether the table has any date partitions."""
        return bool(self.folder.partition_values("year"))

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the rows in an inclusive date range. Partitions outside the range are pruned."""
        schema = f"{self.schema}, year int, month int, day int, commit string"
        df = self.folder.spark.read.schema(schema).parquet(self.folder.create().path)
        if first_day is not None:
            df = df.filter(make_date(*DATE_PARTITION_COLUMNS) >= first_day)
        if last_day is not None:
            df = df.filter(make_date(*DATE_PARTITION_COLUMNS) <= last_day)
        return df.drop("commit")
