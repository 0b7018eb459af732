"""Convert JMX MBean samples to named metrics, and resample metrics into fixed-step time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    expr,
    isnotnull,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sort_array,
    struct,
    substring,
    transform,
    try_reflect,
    when,
)

from stallflow.functions.columns import ColumnOrName
from stallflow.functions.text import non_empty
from stallflow.functions.times import step_start
from stallflow.operators.ordered import following, previous, running, total
from stallflow.operators.sizing import materialize_if_large
from stallflow.operators.skew import lookup

METRIC_KEY_COLUMNS = ("cluster_name", "metric_name")
SERIES_KEY_COLUMNS = ("instance", "labels")

_TEMPLATE_GROUPS = 9
_TASK_STATUS_PATTERN = (
    r"(?s)\Alink\.task<connector=(.+), task=([0-9]+)><>status: ([a-z]+)\z"
)


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def relabel_samples(samples_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Name, label and scale each sample using the first rule for its job that matches its bean.

    Samples without a matching rule or a finite value are dropped. Patterns run once per distinct bean, not per sample.
    """
    bean_metrics_df = materialize_if_large(
        _apply_relabel_rules(samples_df.select("job", "bean").distinct(), rules_df)
    )
    value = coalesce("fixed_value", "reading") * coalesce("value_factor", lit(1.0))
    return (
        lookup(
            samples_df,
            bean_metrics_df,
            ["job", "bean"],
            ["ts", "cluster_name", "instance"],
            "inner",
        )
        .withColumn("value", value)
        .filter(is_finite("value"))
        .select(
            "ts",
            "cluster_name",
            "instance",
            "rule_id",
            "metric_name",
            "labels",
            "metric_type",
            "value",
        )
    )


def get_latest_per_step(
    metrics_df: DataFrame, series_keys: Sequence[str], step_seconds: int
) -> DataFrame:
    """Return the latest ``ts`` and ``value`` per series and step. Ties are broken by the greatest value."""
    grouped = metrics_df.groupBy(
        *series_keys, step_start("ts", step_seconds).alias("step_start")
    )
    return grouped.agg(F.max(struct("ts", "value")).alias("last")).select(
        *series_keys, "step_start", "last.*"
    )


def sum_per_step(
    metrics_df: DataFrame, step_seconds: int = 15, threshold: float = 0.0
) -> DataFrame:
    """Sum each metric across its series per cluster and step. Values are not forward-filled into later steps."""
    return (
        get_latest_per_step(
            metrics_df, [*METRIC_KEY_COLUMNS, *SERIES_KEY_COLUMNS], step_seconds
        )
        .groupBy(*METRIC_KEY_COLUMNS, "step_start")
        .agg(F.sum("value").alias("total"), count("*").alias("series_count"))
        .withColumn("breached", col("total") > threshold)
    )


def compute_counter_rates(
    metrics_df: DataFrame, window_seconds: int = 900
) -> DataFrame:
    """Compute each counter's increase and rate per window. A decrease is treated as a counter reset to zero."""
    series_keys = [*METRIC_KEY_COLUMNS, *SERIES_KEY_COLUMNS]
    readings_df = materialize_if_large(
        metrics_df.groupBy(*series_keys, "ts").agg(F.max("value").alias("value"))
    )
    lagged_df = running(
        readings_df, series_keys, ["ts"], before=previous("value")
    ).filter("before IS NOT NULL")
    is_reset = col("value") < col("before")
    increase = when(is_reset, col("value")).otherwise(col("value") - col("before"))
    per_series_df = lagged_df.groupBy(
        *series_keys, step_start("ts", window_seconds).alias("window_start")
    ).agg(F.sum(increase).alias("gain"), count_if(is_reset).alias("resets"))
    return per_series_df.groupBy(*METRIC_KEY_COLUMNS, "window_start").agg(
        F.sum("gain").alias("increase"),
        (F.sum("gain") / window_seconds).alias("rate_per_second"),
        F.sum("resets").alias("resets"),
        count("*").alias("series_count"),
    )


def build_task_status_periods(samples_df: DataFrame) -> DataFrame:
    """Return each connector task's periods of unchanged status. Conflicts resolve to the alphabetically first status."""
    task_keys = ["cluster_name", "connector", "task"]
    connector, task_id, status = (
        regexp_extract("bean", _TASK_STATUS_PATTERN, group) for group in (1, 2, 3)
    )
    statuses_df = materialize_if_large(
        samples_df.filter(
            (col("job") == "connect") & col("bean").rlike(_TASK_STATUS_PATTERN)
        )
        .groupBy(
            "cluster_name", connector.alias("connector"), task_id.alias("task"), "ts"
        )
        .agg(F.min(status).alias("status"))
    )
    lagged_df = materialize_if_large(
        running(
            statuses_df,
            task_keys,
            ["ts"],
            before=previous("status"),
            next_ts=following("ts"),
        )
    )
    numbered_df = running(
        lagged_df, task_keys, ["ts"], period=total(expr("int(status != before)"))
    )
    periods_df = numbered_df.groupBy(*task_keys, "period", "status").agg(
        F.min("ts").alias("started_at"),
        max_by("next_ts", "ts").alias("ended_at"),
        count("*").alias("samples"),
    )
    return periods_df.select(*task_keys, "started_at", "status", "ended_at", "samples")


def _apply_relabel_rules(beans_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    padded_rules_df = rules_df.withColumn(
        "bean_pattern", _pad_capture_groups("bean_pattern")
    )
    matches_df = lookup(beans_df, padded_rules_df, ["job"], ["bean"], "inner").filter(
        rlike("bean", "bean_pattern")
    )
    first_rule = min_by(struct(*rules_df.drop("job").columns), "rule_id")
    capture_groups = expr(
        f"transform(sequence(1, {_TEMPLATE_GROUPS}), n -> regexp_extract(bean, bean_pattern, n))"
    )
    first_match_df = (
        matches_df.groupBy("job", "bean")
        .agg(first_rule.alias("rule"))
        .select("job", "bean", "rule.*")
    )

    def render_label(template: Column) -> Column:
        name = _sanitize_name(_render_template(template["label_name"]))
        value = _render_template(template["label_value"])
        return concat(non_empty(name), lit("="), non_empty(value))

    return first_match_df.withColumn("groups", capture_groups).select(
        *("job", "bean", "rule_id", "metric_type", "value_factor", "fixed_value"),
        _sanitize_name(_render_template("name_template")).alias("metric_name"),
        coalesce(
            sort_array(array_compact(transform("labels", render_label))), array()
        ).alias("labels"),
    )


def _pad_capture_groups(pattern_col: str) -> Column:
    """Append empty capture groups so that every group a template references exists. Invalid patterns become null."""

    def null_if_invalid(regex: Column) -> Column:
        match_result = try_reflect(
            lit("java.util.regex.Pattern"), lit("matches"), regex, lit("")
        )
        return when(isnotnull(match_result), regex)

    # A pattern may end inside a \Q quote or a comment. Either must be terminated before anything is appended.
    terminated_pattern = coalesce(
        null_if_invalid(concat(pattern_col, lit(r"\E"))), pattern_col
    )
    return when(
        isnotnull(null_if_invalid(col(pattern_col))),
        concat(terminated_pattern, lit("(?x)\n" + "()" * _TEMPLATE_GROUPS)),
    )


def _render_template(template: ColumnOrName) -> Column:
    """Substitute ``$1`` to ``$9`` in a single pass, so that placeholders inside captured text are not expanded."""

    def substitute_token(token: Column) -> Column:
        group = element_at("groups", substring(token, 2, 1).cast("int"))
        return when(token.rlike(r"\A\$[1-9]"), group).otherwise(token)

    return array_join(
        transform(
            regexp_extract_all(template, lit(r"\$[1-9]?|[^$]+"), 0), substitute_token
        ),
        "",
    )


def _sanitize_name(name: Column) -> Column:
    return lower(regexp_replace(name, "[^A-Za-z0-9:]+", "_"))
