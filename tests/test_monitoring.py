"""Tests for exporter rules and for alerts with non-default timings."""

from stallflow.operators import alerts, metrics
from stallflow.plans.monitoring import alert_hold_stream
from stallflow.sources.exporter_config import read_exporter_rules
from tests.support import assert_same_rows, at, frame, collect_values

EXPORTER_CONFIG = r"""
rules:
  - pattern: 'pool<name=(.+)><>wait-ms'
    name: Pool_$1_wait_seconds
    labels: {poolName: "$1"}
    type: GAUGE
    valueFactor: 0.001
  - pattern: '(?x) state:\s(\w+)  # ends in a comment'
    name: state_$1
    value: 1
  - pattern: '\Qends.in.a.quotation('
    name: quoted
"""


def test_relabels_samples_using_exporter_config_rules(spark, tmp_path):
    (tmp_path / "broker.yml").write_text(EXPORTER_CONFIG)
    rules = read_exporter_rules(spark, {"broker": str(tmp_path / "broker.yml")})
    beans = [
        "pool<name=Read-Only><>wait-ms",
        "task<><>state: up",
        "ends.in.a.quotation(",
        "unknown",
    ]
    samples = frame(
        spark,
        "bean_samples",
        [(at(0), "c", "i", "broker", bean, 500.0) for bean in beans],
    )
    assert_same_rows(
        metrics.relabel_samples(samples, rules).select(
            "metric_name", "labels", "metric_type", "value"
        ),
        [
            ("pool_read_only_wait_seconds", ["poolname=Read-Only"], "GAUGE", 0.5),
            ("state_up", [], "UNTYPED", 1.0),
            ("quoted", [], "UNTYPED", 500.0),
        ],
    )


def test_notifications_repeat_within_step_and_skip_alerts_resolved_during_wait(spark):
    rule = alerts.AlertRule(
        "Lag",
        "lag",
        threshold=1,
        step_seconds=10,
        hold_seconds=5,
        wait_seconds=12,
        repeat_seconds=4,
    )
    sums = [
        ("c", at(10 * step), value)
        for step, value in enumerate([2.0, 2.0, 1.0, 2.0, 3.0, 4.0, 0.0])
    ]
    states = alerts.evaluate_rule(
        frame(spark, "cluster_name string, step_start timestamp, value double", sums),
        rule,
    )
    notifications = alerts.build_notifications(states, rule).select(
        "notified_at", "kind", "value"
    )
    assert_same_rows(
        notifications,
        [(at(52), "firing", 4.0), (at(56), "repeat", 4.0), (at(60), "resolved", None)],
    )


def test_late_samples_merge_then_split_breach_periods(
    spark, inbox, workspace, either_size
):
    def run_and_get_states(*readings):
        samples = [
            (at(time), "c", "i", "broker", alerts.UNDER_REPLICATION_BEAN, value)
            for time, value in readings
        ]
        inbox.add("bean_samples", samples)
        return collect_values(
            alert_hold_stream(spark, inbox.path, workspace),
            "state",
            order_by="step_start",
        )

    assert run_and_get_states((0, 1), (15, 1), (45, 1), (60, 1)) == ["pending"] * 4
    assert run_and_get_states((30, 1)) == ["pending"] * 4 + ["firing"]
    assert run_and_get_states((16, 0)) == ["pending"] * 4
