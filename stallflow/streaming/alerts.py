"""Incremental alert state tracking over a stream of metric samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from stallflow.functions.columns import collect_single_row
from stallflow.functions.times import add_seconds
from stallflow.operators import alerts
from stallflow.operators.metrics import is_finite, get_latest_per_step
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import lookup
from stallflow.sources.stored import MergeTable, UpsertTable
from stallflow.sources.workspace import Workspace
from stallflow.streaming.job import StreamJob


class AlertTracker(StreamJob):
    """Maintains the pending and firing states of an alert on one bean's readings.

    A late sample can merge, extend or split runs of active steps. Each batch therefore re-evaluates its clusters, but
    only from the start of the run that its earliest sample could affect.
    """

    def __init__(
        self,
        workspace: Workspace,
        rule: alerts.AlertRule = alerts.UNDER_REPLICATION_RULE,
        bean: str = alerts.UNDER_REPLICATION_BEAN,
    ):
        super().__init__(workspace, f"alert_{rule.name}")
        self.rule = rule
        self.bean = bean
        self._readings = MergeTable(
            self.tables / "readings",
            "cluster_name string, instance string, step_start timestamp, ts timestamp, value double",
            self._last_readings,
        )
        self._states = UpsertTable(
            self.tables / "states",
            """cluster_name string, step_start timestamp, value double, active_since timestamp, state string,
            severity string""",
            ["cluster_name", "step_start"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        samples = stream.filter((col("bean") == self.bean) & is_finite("reading"))
        return samples.select(
            "cluster_name", "instance", "ts", col("reading").alias("value")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        readings = self._readings.upsert(self._last_readings(batch), batch_id)
        if batch_id > 0:
            readings = self._affected_readings(readings, batch_id)
        self._states.upsert(
            alerts.evaluate_rule(alerts.sum_by_cluster(readings), self.rule), batch_id
        )

    def states(self) -> DataFrame:
        """Return one row per cluster and step in which the alert is pending or firing."""
        return alerts.active(self._states.read())

    def _last_readings(self, samples: DataFrame) -> DataFrame:
        return get_latest_per_step(
            samples, ["cluster_name", "instance"], self.rule.step_seconds
        )

    def _affected_readings(self, new_readings: DataFrame, batch_id: int) -> DataFrame:
        previous_step = add_seconds(F.min("step_start"), -self.rule.step_seconds).alias(
            "step_start"
        )
        boundaries = materialize_if_large(
            new_readings.groupBy("cluster_name").agg(previous_step)
        )
        boundary_states = self._states.read(through=batch_id - 1, only=boundaries)
        run_starts = materialize_if_large(
            boundaries.join(boundary_states, boundaries.columns, "left").select(
                "cluster_name", coalesce("active_since", "step_start").alias("since")
            )
        )
        (earliest_start,) = collect_single_row(run_starts.agg(F.min("since")))
        stored = self._readings.read_unmerged(through=batch_id).filter(
            col("step_start") >= lit(earliest_start)
        )
        affected = lookup(
            stored, run_starts, ["cluster_name"], ["instance", "ts"], "inner"
        ).filter("step_start >= since")
        return self._last_readings(affected)
