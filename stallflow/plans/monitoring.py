"""Jobs that turn broker and connector samples into metrics and alerts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit, try_element_at

from stallflow.operators import alert_groups, alerts, metrics
from stallflow.operators.alerts import UNDER_REPLICATION_RULE, AlertRule
from stallflow.sources.scratch import materialize, scratch_scope
from stallflow.sources.stored import AppendTable
from stallflow.sources.tables import make_table_loader, read_table, read_table_stream
from stallflow.sources.workspace import Workspace
from stallflow.streaming.alert_messages import AlertNotifier
from stallflow.streaming.alerts import AlertTracker
from stallflow.streaming.backfill import Backfill

__all__ = [
    "alert_group_messages",
    "alert_hold_stream",
    "alert_messages_stream",
    "broker_down_alerts",
    "connector_status_periods",
    "metric_counter_rates",
    "metric_relabel",
    "metric_sum",
    "replication_alerting",
]


def metric_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate samples and convert them to named, labelled metrics using the first matching exporter rule."""
    samples, rules = (
        read_table(spark, data_dir, name) for name in ("bean_samples", "exporter_rules")
    )
    return metrics.relabel_samples(samples.distinct(), rules)


def metric_sum(spark: SparkSession, data_dir: str, step_seconds: int = 15) -> DataFrame:
    """Sum each gauge across its series per cluster and step, and flag totals above zero."""
    return metrics.sum_per_step(
        _read_metrics(spark, data_dir).filter("metric_type = 'GAUGE'"), step_seconds
    )


def metric_counter_rates(
    spark: SparkSession, data_dir: str, window_seconds: int = 900
) -> DataFrame:
    """Compute each counter's rate per window (15 minutes by default), accounting for counter resets on restart."""
    return metrics.compute_counter_rates(
        _read_metrics(spark, data_dir).filter("metric_type = 'COUNTER'"), window_seconds
    )


def connector_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods each connector task spent in each status (running, failed, paused, etc.)."""
    return metrics.build_task_status_periods(
        read_table(spark, data_dir, "bean_samples")
    )


def broker_down_alerts(
    spark: SparkSession, data_dir: str, max_silence_seconds: int = 60
) -> DataFrame:
    """Return one alert per broker heartbeat gap, with the time the broker recovered."""
    return alerts.find_heartbeat_gaps(
        read_table(spark, data_dir, "bean_samples"), max_silence_seconds
    )


def alert_hold_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Track and return under-replication alert states: pending until the hold duration elapses, then firing."""
    job = AlertTracker(workspace or Workspace.scratch(spark))
    return job.run(read_table_stream(spark, data_dir, "bean_samples")).states()


@scratch_scope()
def replication_alerting(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    metric: str = UNDER_REPLICATION_RULE.metric,
    step_seconds: int = UNDER_REPLICATION_RULE.step_seconds,
    hold_seconds: int = UNDER_REPLICATION_RULE.hold_seconds,
    wait_seconds: int = UNDER_REPLICATION_RULE.wait_seconds,
    repeat_seconds: int = UNDER_REPLICATION_RULE.repeat_seconds,
) -> DataFrame:
    """Build under-replication notifications from raw samples, appending only those not already sent."""
    workspace = workspace or Workspace.scratch(spark)
    rule = replace(
        UNDER_REPLICATION_RULE,
        metric=metric,
        step_seconds=step_seconds,
        hold_seconds=hold_seconds,
        wait_seconds=wait_seconds,
        repeat_seconds=repeat_seconds,
    )
    series = workspace.save(
        "alert_series",
        _read_metrics(spark, data_dir).filter(col("metric_name") == rule.metric),
    )
    states = workspace.save(
        "alert_states",
        alerts.active(
            alerts.evaluate_rule(_compute_cluster_values(series, rule), rule)
        ),
    )

    sent_table = AppendTable(
        workspace.tables / "alert_notifications", alerts.NOTIFICATION_SCHEMA
    )
    dedup_keys = ["cluster_name", "active_since", "notified_at"]
    sent_table.append(
        alerts.build_notifications(states, rule).join(
            sent_table.read(), dedup_keys, "left_anti"
        ),
        sent_table.next_batch(),
    )
    return sent_table.read()


@scratch_scope()
def alert_group_messages(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    rule: AlertRule = UNDER_REPLICATION_RULE,
    grouping: alert_groups.GroupingConfig = alert_groups.GroupingConfig(),
) -> DataFrame:
    """Group alerts across clusters into messages, append those not already sent, and return each message's alerts."""
    workspace = workspace or Workspace.scratch(spark)
    values = _compute_cluster_values(
        _read_metrics(spark, data_dir).filter(col("metric_name") == rule.metric), rule
    )
    states = materialize(alerts.evaluate_rule(values, rule, silence_ends_runs=True))
    sent_table = AppendTable(
        workspace.tables / "alert_messages" / rule.name, alert_groups.MESSAGE_SCHEMA
    )
    due_messages = alert_groups.messages(states, rule, grouping)
    sent_table.append(
        due_messages.join(sent_table.read(), ["group_key", "sent_at"], "left_anti"),
        sent_table.next_batch(),
    )
    labels = expr(
        "transform(map_entries(labels), label -> concat(label.key, '=', label.value))"
    )
    description = try_element_at("annotations", lit("description"))
    exploded_alerts = sent_table.read().select("sent_at", inline("alerts"))
    return exploded_alerts.withColumns(
        {"labels": labels, "description": description}
    ).drop("annotations")


def alert_messages_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    rule: AlertRule = UNDER_REPLICATION_RULE,
    grouping: alert_groups.GroupingConfig = alert_groups.GroupingConfig(),
    num_batches: int = 3,
) -> DataFrame:
    """Stream the samples in time order, send each grouped message once when it is due, and return the message log."""
    load_rules = make_table_loader(spark, data_dir, "exporter_rules")
    job = AlertNotifier(
        workspace or Workspace.scratch(spark), load_rules, rule, grouping
    )
    return (
        Backfill(job, "ts", num_batches)
        .feed(data_dir, "bean_samples")
        .finish()
        .log()
        .drop("group_key")
    )


def _compute_cluster_values(series: DataFrame, rule: AlertRule) -> DataFrame:
    readings = metrics.get_latest_per_step(
        series, ["cluster_name", *metrics.SERIES_KEY_COLUMNS], rule.step_seconds
    )
    return alerts.sum_by_cluster(readings)


def _read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return relabelled samples without deduplicating, saving a shuffle when the next step drops duplicates anyway."""
    return metrics.relabel_samples(
        read_table(spark, data_dir, "bean_samples"),
        read_table(spark, data_dir, "exporter_rules"),
    )
