"""Group alerts by label into messages that are sent when a group changes and repeated while it keeps firing."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    create_map,
    equal_null,
    explode,
    expr,
    format_string,
    greatest,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from stallflow.functions.columns import collect_single_row
from stallflow.operators.alerts import AlertRule
from stallflow.operators.ordered import latest, previous, running
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import lookup
from stallflow.sources.scratch import materialize

_ALERT_FIELDS = {
    "cluster_name": "string",
    "active_since": "timestamp",
    "status": "string",
    "value": "double",
    "labels": "map<string, string>",
    "annotations": "map<string, string>",
}
MESSAGE_SCHEMA = f"""
    group_key string, sent_at timestamp,
    alerts array<struct<{", ".join(f"{name}: {data_type}" for name, data_type in _ALERT_FIELDS.items())}>>"""
TIMING_SCHEMA = (
    "started array<string>, checks array<struct<opened: bigint, check: bigint>>"
)

# Times in these columns are epoch seconds.
FIRING_STEP_SCHEMA = "group_key string, step bigint, firing_since bigint, opened bigint"


@dataclass(frozen=True)
class GroupingConfig:
    """Alert grouping settings. Alerts are grouped by the labels in ``by``, which may include ``cluster_name``.

    A group opens when an alert fires after a step with no firing alerts. It is checked ``wait_seconds`` later and then
    every ``interval_seconds``, until a check finds nothing firing. A check sends a message if the firing alerts have
    changed, or if the last message is at least ``repeat_seconds`` old.
    """

    by: tuple[str, ...] = ("alertname",)
    wait_seconds: int = 10
    interval_seconds: int = 10
    repeat_seconds: int = 3600


def messages(states: DataFrame, rule: AlertRule, grouping: GroupingConfig) -> DataFrame:
    """Build ``MESSAGE_SCHEMA`` rows from the output of ``alerts.evaluate_rule``, up to the end of its last step.

    Each firing step generates its own checks, so a run or a group's history is never collected in one place.
    """
    (last_step,) = collect_single_row(states.agg(F.max(unix_seconds("step_start"))))
    checks_df = checks(get_firing_steps(states, rule, grouping), rule, grouping)
    checks_df = materialize(
        checks_df.filter(unix_seconds("sent_at") < lit(last_step) + rule.step_seconds)
    )
    return build_group_messages(checks_df, rule, grouping).select(
        "group_key", "sent_at", "alerts"
    )


def get_firing_steps(
    states: DataFrame,
    rule: AlertRule,
    grouping: GroupingConfig,
    previous_steps: DataFrame | None = None,
) -> DataFrame:
    """Return firing ``states`` with the ``FIRING_STEP_SCHEMA`` columns. ``opened`` is the step when the group opened.

    When resuming, pass an earlier result that covers the first steps of ``states`` as ``previous_steps``.
    """
    fields = _template_fields(rule)
    group_key = concat_ws(
        ",",
        *(
            concat(lit(f"{name}="), fields[name])
            for name in grouping.by
            if name in fields
        ),
    )
    firing_df = states.filter("state = 'firing'").withColumns(
        {
            "group_key": group_key,
            "step": unix_seconds("step_start"),
            "firing_since": unix_seconds("active_since") + rule.seconds_to_fire,
        }
    )
    steps_df = firing_df.selectExpr("group_key", "step", "step AS since")
    if previous_steps is not None:
        steps_df = steps_df.union(previous_steps.select("group_key", "step", "opened"))
    steps_df = materialize_if_large(
        steps_df.groupBy("group_key", "step").agg(F.min("since").alias("since"))
    )
    lagged_df = materialize_if_large(
        running(steps_df, ["group_key"], ["step"], before=previous("step"))
    )
    is_group_start = ~equal_null("before", col("step") - rule.step_seconds)
    group_starts_df = running(
        lagged_df,
        ["group_key"],
        ["step"],
        opened=latest(when(is_group_start, col("since"))),
    )
    return lookup(
        firing_df,
        group_starts_df.drop("before", "since"),
        ["group_key", "step"],
        ["cluster_name"],
        "inner",
    )


def build_group_messages(
    checks_df: DataFrame,
    rule: AlertRule,
    grouping: GroupingConfig,
    last_sent: DataFrame | None = None,
) -> DataFrame:
    """Return the ``MESSAGE_SCHEMA`` and ``TIMING_SCHEMA`` columns for the :func:`checks` that send a message.

    ``started`` lists the clusters of the message's newly firing alerts. When resuming, ``last_sent`` holds the
    ``check`` of each group's last message before ``checks_df``.
    """
    check_keys = ["group_key", "opened", "check"]
    changes_df = checks_df.groupBy(*check_keys).agg(bool_or("is_news").alias("is_news"))
    if last_sent is not None:
        changes_df = changes_df.union(last_sent.select(*check_keys, lit(True)))
    last_change_df = running(
        materialize_if_large(changes_df),
        check_keys[:2],
        ["check"],
        last_news=latest(when(col("is_news"), col("check"))),
    )
    checks_per_repeat = math.ceil(grouping.repeat_seconds / grouping.interval_seconds)
    due_checks_df = last_change_df.filter(
        (col("check") - col("last_news")) % checks_per_repeat == 0
    )

    labels = {name: lit(value) for name, value in rule.all_labels().items()}
    annotations = {
        name: _render_template(template, _template_fields(rule))
        for name, template in rule.annotations.items()
    }
    annotated_df = checks_df.withColumns(
        {"labels": _as_map(labels), "annotations": _as_map(annotations)}
    )
    grouped_alerts = annotated_df.join(due_checks_df, check_keys, "left_semi").groupBy(
        "group_key", "sent_at"
    )
    return grouped_alerts.agg(
        collect_list(struct(*_ALERT_FIELDS)).alias("alerts"),
        expr(
            "sort_array(collect_list(cluster_name) FILTER (WHERE is_news AND status = 'firing')) AS started"
        ),
        collect_set(struct("opened", "check")).alias("checks"),
    )


def checks(
    firing_steps: DataFrame, rule: AlertRule, grouping: GroupingConfig
) -> DataFrame:
    """Return a row per numbered ``check`` at which an alert is firing, plus the next one, which reports it resolved."""
    first_check_time = col("opened") + grouping.wait_seconds

    def get_next_check(time: Column) -> Column:
        return greatest(
            ceil((time - first_check_time) / grouping.interval_seconds), lit(0)
        )

    first_firing_check = get_next_check(col("firing_since"))
    check_after_step = get_next_check(col("step") + rule.step_seconds)
    check = col("check")
    return (
        firing_steps.withColumn(
            "check", explode(sequence(get_next_check(col("step")), check_after_step))
        )
        .filter(
            (check < check_after_step)
            | (col("ends_run") & (check > first_firing_check))
        )
        .withColumns(
            {
                "status": when(check < check_after_step, "firing").otherwise(
                    "resolved"
                ),
                "is_news": (check == first_firing_check) | (check == check_after_step),
                "sent_at": timestamp_seconds(
                    first_check_time + check * grouping.interval_seconds
                ),
            }
        )
    )


def _template_fields(rule: AlertRule) -> dict[str, Column]:
    labels = {name: lit(value) for name, value in rule.all_labels().items()}
    return labels | {"cluster_name": col("cluster_name"), "value": col("value")}


def _render_template(template: str, fields: Mapping[str, Column]) -> Column:
    parts = []
    for literal_text, field_name, format_spec, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if field_name is not None:
            value = fields[field_name]
            parts.append(
                format_string("%.0f", value - value % 1)
                if format_spec == "d"
                else value.cast("string")
            )
    return concat_ws("", *parts)


def _as_map(values: Mapping[str, Column]) -> Column:
    entries = (
        column for name in sorted(values) for column in (lit(name), values[name])
    )
    return create_map(*entries).cast("map<string, string>")
