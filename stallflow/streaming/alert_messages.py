"""Grouped alert notifications from a stream of metric samples."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, struct, unix_seconds

from stallflow.functions.columns import empty_dataframe
from stallflow.functions.times import step_start
from stallflow.operators import alert_groups, alerts, metrics
from stallflow.operators.alert_groups import GroupingConfig
from stallflow.operators.ordered import previous, running_count, running
from stallflow.schemas import TABLE_SCHEMAS
from stallflow.sources.scratch import materialize, scratch_scope
from stallflow.sources.stored import AppendTable
from stallflow.sources.tables import TableLoader
from stallflow.sources.workspace import Workspace
from stallflow.streaming.job import StreamJob

_SERIES_KEYS = ("cluster_name", *metrics.SERIES_KEY_COLUMNS)
_READING_SCHEMA = """
    cluster_name string, instance string, labels array<string>, step_start timestamp, ts timestamp, value double,
    first_ts timestamp"""
_ALERT_STATE_SCHEMA = """
    cluster_name string, step_start timestamp, value double, active_since timestamp, state string, ends_run boolean"""

_MIN_STEP_SENTINEL = -(2**62)


class AlertNotifier(StreamJob):
    """Emits the messages of ``alert_groups`` as soon as they are final. Emitted messages are never updated.

    Event time drives the watermark: a step is closed by the first sample of a later step. Each batch evaluates only the
    steps it closes, starting from the previous batch's state: the readings of the open step, the active alerts, each
    group's open time (which schedules its checks) and its last message (which schedules repeats). Work and state
    therefore don't grow with the history. Samples for an already closed step are reported by :meth:`late_readings`.

    Micro-batches use even epoch IDs and :meth:`finish` uses odd ones. Writing the watermark commits an epoch.
    """

    def __init__(
        self,
        workspace: Workspace,
        exporter_rules: TableLoader,
        rule: alerts.AlertRule = alerts.UNDER_REPLICATION_RULE,
        grouping: GroupingConfig = GroupingConfig(),
    ):
        super().__init__(workspace, f"alert_messenger_{rule.name}")
        self.exporter_rules = exporter_rules
        self.rule = rule
        self.grouping = grouping
        self.sent = AppendTable(
            self.tables / "messages",
            f"{alert_groups.MESSAGE_SCHEMA}, {alert_groups.TIMING_SCHEMA}, released_by timestamp",
        )
        self._readings = AppendTable(
            self.tables / "readings", f"{_READING_SCHEMA}, is_late boolean"
        )
        self._holds = AppendTable(self.tables / "holds", _ALERT_STATE_SCHEMA)
        self._firing = AppendTable(
            self.tables / "firing",
            f"{_ALERT_STATE_SCHEMA}, {alert_groups.FIRING_STEP_SCHEMA}",
        )
        self._last_sent = AppendTable(
            self.tables / "last_sent", "group_key string, opened bigint, check bigint"
        )
        self._clock = AppendTable(self.tables / "clock", "closed_before bigint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if 2 * batch_id - 1 in self.sent.batches():
            self._take_turn(2 * batch_id - 1)
        self._take_turn(2 * batch_id, batch)

    @scratch_scope()
    def finish(self) -> Self:
        """Close the last open step at the end of the input. The stream can still be resumed afterwards."""
        epoch = self._clock.next_batch()
        if epoch % 2 and epoch + 1 not in self._readings.batches():
            self._take_turn(epoch)
        return self

    def log(self) -> DataFrame:
        """Return one row per message, numbered within its group.

        Each row summarizes the firing, started and resolved alerts, with the time of the sample that triggered it.
        """
        numbered = running(
            self.sent.read(), ["group_key"], ["sent_at"], message_no=running_count()
        )
        return numbered.withColumn(
            "active", expr("filter(alerts, alert -> alert.status = 'firing')")
        ).selectExpr(
            *("group_key", "sent_at", "message_no", "bigint(size(active)) AS firing"),
            "aggregate(active, 0D, (total, alert) -> total + alert.value) AS total_value",
            "started",
            "sort_array(filter(alerts, alert -> alert.status = 'resolved').cluster_name) AS resolved",
            "released_by",
        )

    def late_readings(self) -> DataFrame:
        """Return the readings that were ignored because they arrived after their step was closed."""
        return (
            self._readings.read().filter("is_late").select(*_SERIES_KEYS, "ts", "value")
        )

    def _take_turn(self, epoch: int, samples: DataFrame | None = None) -> None:
        """Run one epoch, closing all steps before the latest. Without ``samples``, close the latest step too."""
        last_epoch = self._clock.next_batch() - 1
        if epoch <= last_epoch:
            return

        def read_state(table: AppendTable) -> DataFrame:
            return (
                table.read_batch(last_epoch)
                if last_epoch >= 0
                else table.read(through=last_epoch)
            )

        step = unix_seconds("step_start")
        spark = self.workspace.spark
        (watermark,) = read_state(self._clock).first() or [_MIN_STEP_SENTINEL]
        new_samples = (
            empty_dataframe(spark, TABLE_SCHEMAS["bean_samples"])
            if samples is None
            else samples
        )
        merged = self._merged_readings(
            new_samples, read_state(self._readings).filter(step >= watermark)
        )
        readings = self._readings.append(
            merged.withColumn("is_late", step < watermark), epoch
        ).filter("NOT is_late")
        (max_step,) = readings.agg(F.max(step)).first()
        new_watermark = (
            watermark
            if max_step is None
            else max_step + (self.rule.step_seconds if samples is None else 0)
        )

        # A resolved alert is reported up to one interval after its last step.
        is_recent = (
            step >= watermark - self.rule.step_seconds - self.grouping.interval_seconds
        )
        prior = read_state(self._holds).filter(is_recent).drop("state", "ends_run")
        values = alerts.sum_by_cluster(
            readings.filter(step < new_watermark)
        ).unionByName(prior, allowMissingColumns=True)
        active = self._holds.append(
            alerts.active(
                alerts.evaluate_rule(values, self.rule, silence_ends_runs=True)
            ),
            epoch,
        )
        firing = alert_groups.get_firing_steps(
            active, self.rule, self.grouping, read_state(self._firing).filter(is_recent)
        )
        firing = self._firing.append(firing, epoch)

        checks = alert_groups.checks(firing, self.rule, self.grouping)
        due_checks = materialize(
            checks.filter(unix_seconds("sent_at").between(watermark, new_watermark - 1))
        )
        messages = alert_groups.build_group_messages(
            due_checks, self.rule, self.grouping, read_state(self._last_sent)
        )
        sent = self.sent.append(
            messages.join(_get_release_times(due_checks, readings), "sent_at"), epoch
        )

        timers = read_state(self._last_sent).union(
            sent.select("group_key", inline("checks"))
        )
        active_timers = timers.join(
            firing.select("group_key", "opened").distinct(), ["group_key", "opened"]
        )
        self._last_sent.append(
            active_timers.groupBy("group_key", "opened").agg(
                F.max("check").alias("check")
            ),
            epoch,
        )
        self._clock.append(
            spark.range(new_watermark, new_watermark + 1, numPartitions=1).toDF(
                "closed_before"
            ),
            epoch,
        )

    def _merged_readings(self, samples: DataFrame, buffered: DataFrame) -> DataFrame:
        """Merge new samples with buffered readings, keeping the last value and first timestamp per series and step."""
        relabeled = metrics.relabel_samples(samples, self.exporter_rules()).filter(
            col("metric_name") == self.rule.metric
        )
        new = relabeled.select(
            *_SERIES_KEYS, "ts", "value", col("ts").alias("first_ts")
        )
        step = step_start("ts", self.rule.step_seconds).alias("step_start")
        aggs = F.max(struct("ts", "value")).alias("last"), F.min("first_ts").alias(
            "first_ts"
        )
        return (
            new.union(buffered.select(new.columns))
            .groupBy(*_SERIES_KEYS, step)
            .agg(*aggs)
            .select("*", "last.*")
        )


def _get_release_times(checks: DataFrame, readings: DataFrame) -> DataFrame:
    """For each ``sent_at``, return the timestamp of the first sample in the next non-empty step."""
    first_samples = readings.groupBy(col("step_start").alias("sent_at")).agg(
        F.min("first_ts").alias("first_ts")
    )
    timeline = (
        checks.select("sent_at")
        .distinct()
        .unionByName(first_samples, allowMissingColumns=True)
    )
    with_release_times = running(
        timeline,
        [],
        [-unix_seconds("sent_at"), "first_ts"],
        released_by=previous("first_ts"),
    )
    return with_release_times.filter("first_ts IS NULL").drop("first_ts")
