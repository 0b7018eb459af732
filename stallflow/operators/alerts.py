"""Evaluate alert rules over metric time series and schedule the resulting notifications."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

from stallflow.functions.times import add_seconds
from stallflow.operators.ordered import following, latest, previous, running
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import lookup

NOTIFICATION_SCHEMA = """
    cluster_name string, active_since timestamp, notified_at timestamp, kind string, value double, alert_name string,
    severity string"""


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires when a metric's per-cluster sum has stayed above the threshold for ``hold_seconds``.

    The first notification is sent ``wait_seconds`` later and repeated every ``repeat_seconds``. ``annotations`` are
    templates that may reference any label, ``{cluster_name}`` and ``{value}``; ``{value:d}`` truncates to an integer.
    """

    name: str
    metric: str
    severity: str = "critical"
    threshold: float = 0.0
    step_seconds: int = 15
    hold_seconds: int = 60
    wait_seconds: int = 10
    repeat_seconds: int = 3600
    labels: Mapping[str, str] = field(default_factory=dict)
    annotations: Mapping[str, str] = field(default_factory=dict)

    def all_labels(self) -> dict[str, str]:
        return {"alertname": self.name, "severity": self.severity, **self.labels}

    @property
    def seconds_to_fire(self) -> int:
        return math.ceil(self.hold_seconds / self.step_seconds) * self.step_seconds

    @property
    def seconds_to_first_notification(self) -> int:
        return self.seconds_to_fire + self.wait_seconds


UNDER_REPLICATION_RULE = AlertRule(
    "UnderReplicatedPartitions",
    "broker_server_replicamanager_underreplicatedpartitions",
    labels={"component": "broker", "source": "vmalert"},
    annotations={"description": "Found {value:d} under-replicated partitions."},
)
UNDER_REPLICATION_BEAN = (
    "broker.server<type=ReplicaManager, name=UnderReplicatedPartitions><>Value"
)


def sum_by_cluster(readings: DataFrame) -> DataFrame:
    """Sum the values of all series per cluster and step."""
    return readings.groupBy("cluster_name", "step_start").agg(
        F.sum("value").alias("value")
    )


def evaluate_rule(
    values: DataFrame, rule: AlertRule, silence_ends_runs: bool = False
) -> DataFrame:
    """Compute the alert ``state`` (inactive, pending or firing) for each step of :func:`sum_by_cluster`.

    A run is a sequence of consecutive steps above the threshold, starting at ``active_since``; a step without samples
    also ends it. ``ends_run`` marks its last step once a later step in the same cluster confirms that the run is over,
    or, with ``silence_ends_runs``, also when there is no later step. To resume an evaluation, include its last steps
    along with their ``active_since``.
    """
    partition_cols = ["cluster_name"]
    order_cols = ["step_start"]
    step = struct("step_start", "value")
    is_breached = col("value") > rule.threshold

    def is_adjacent_breach(neighbour_col: str, step_offset: int) -> Column:
        is_adjacent = col(f"{neighbour_col}.step_start") == add_seconds(
            "step_start", step_offset * rule.step_seconds
        )
        return (
            isnotnull(neighbour_col)
            & is_adjacent
            & (col(f"{neighbour_col}.value") > rule.threshold)
        )

    lag_lead_df = materialize_if_large(
        running(
            materialize_if_large(values),
            partition_cols,
            order_cols,
            before=previous(step),
            after=following(step),
        )
    )
    start_time = (
        coalesce("active_since", "step_start")
        if "active_since" in values.columns
        else col("step_start")
    )
    runs_df = running(
        lag_lead_df,
        partition_cols,
        order_cols,
        run_start=latest(when(~is_adjacent_breach("before", -1), start_time)),
    )
    hold_elapsed = col("step_start") >= add_seconds("run_start", rule.hold_seconds)
    return runs_df.select(
        *("cluster_name", "step_start", "value"),
        when(is_breached, col("run_start")).alias("active_since"),
        when(~is_breached, "inactive")
        .when(hold_elapsed, "firing")
        .otherwise("pending")
        .alias("state"),
        lit(rule.severity).alias("severity"),
        (
            is_breached
            & (isnotnull("after") | silence_ends_runs)
            & ~is_adjacent_breach("after", 1)
        ).alias("ends_run"),
    )


def active(states: DataFrame) -> DataFrame:
    return states.filter("state != 'inactive'")


def build_notifications(states: DataFrame, rule: AlertRule) -> DataFrame:
    """Build the ``firing``, ``repeat`` and ``resolved`` notifications from the output of :func:`evaluate_rule`.

    Each step generates the notifications due within it, so a run is never collected in one place.
    """
    first_notify_time = (
        unix_seconds("active_since") + rule.seconds_to_first_notification
    )
    step_start = unix_seconds("step_start")
    step_end = step_start + rule.step_seconds
    start_index, end_index = (
        greatest(ceil((time - first_notify_time) / rule.repeat_seconds), lit(0))
        for time in (step_start, step_end)
    )

    def build_notification(time: Column, kind: Column, value: Column) -> Column:
        return struct(
            timestamp_seconds(time).alias("notified_at"),
            kind.alias("kind"),
            value.alias("value"),
        )

    def build_nth_notification(index: Column) -> Column:
        kind = when(index == 0, "firing").otherwise("repeat")
        return when(
            index < end_index,
            build_notification(
                first_notify_time + index * rule.repeat_seconds, kind, col("value")
            ),
        )

    resolved = when(
        col("ends_run"),
        build_notification(step_end, lit("resolved"), lit(None).cast("double")),
    )
    notifications = array_compact(
        array_append(
            transform(sequence(start_index, end_index), build_nth_notification),
            resolved,
        )
    )
    return states.filter(first_notify_time < step_end).select(
        "cluster_name",
        "active_since",
        inline(notifications),
        lit(rule.name).alias("alert_name"),
        "severity",
    )


def find_heartbeat_gaps(samples: DataFrame, max_silence_seconds: int = 60) -> DataFrame:
    """Return one row per gap in a broker's samples that exceeds ``max_silence_seconds``.

    A trailing gap is measured up to the latest sample in the broker's cluster.
    """
    broker_keys = ["cluster_name", "instance"]
    max_silence_micros = max_silence_seconds * 1_000_000
    heartbeats_df = materialize_if_large(
        samples.filter("job = 'broker'").select(*broker_keys, "ts").distinct()
    )
    gaps_df = running(heartbeats_df, broker_keys, ["ts"], back_at=following("ts"))
    candidates_df = gaps_df.filter(
        isnull("back_at")
        | (unix_micros("back_at") - unix_micros("ts") > max_silence_micros)
    )
    latest_ts_df = materialize_if_large(
        samples.groupBy("cluster_name").agg(F.max("ts").alias("horizon"))
    )
    return (
        lookup(candidates_df, latest_ts_df, ["cluster_name"], ["instance", "ts"])
        .withColumn(
            "silent_micros",
            unix_micros(coalesce("back_at", "horizon")) - unix_micros("ts"),
        )
        .filter(col("silent_micros") > max_silence_micros)
        .select(
            *broker_keys,
            col("ts").alias("last_seen"),
            add_seconds("ts", max_silence_seconds).alias("fired_at"),
            "back_at",
            expr("silent_micros div 1000").alias("silent_ms"),
        )
    )
