"""Reference implementations for metric relabeling with exporter rules, aggregation and alerting."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache
from itertools import count, pairwise, takewhile

from tests.brute_force.formats import EPOCH
from tests.support import Tables

STEP = timedelta(seconds=15)


def floor_time(ts: datetime, length: timedelta) -> datetime:
    return ts - (ts - EPOCH) % length


def find_matching_rule(
    rules: list[dict], job: str, bean: str
) -> tuple[dict, re.Match] | None:
    for rule in rules:
        try:
            if rule["job"] == job and (match := re.search(rule["bean_pattern"], bean)):
                return rule, match
        except re.error:
            continue
    return None


def expand_template(template: str | None, match: re.Match) -> str:
    groups = dict(enumerate(match.groups(), 1))
    return re.sub(
        r"\$([1-9])",
        lambda placeholder: groups.get(int(placeholder[1])) or "",
        template or "",
    )


def sanitize_metric_name(name: str) -> str:
    return re.sub("[^A-Za-z0-9:]+", "_", name).lower()


@cache
def metric_relabel(tables: Tables) -> list[tuple]:
    rules = sorted(tables.rows("exporter_rules"), key=lambda rule: rule["rule_id"])
    metrics = []
    for sample in {repr(row): row for row in tables.rows("bean_samples")}.values():
        if not (rule_match := find_matching_rule(rules, sample["job"], sample["bean"])):
            continue
        rule, match = rule_match
        reading = (
            sample["reading"] if rule["fixed_value"] is None else rule["fixed_value"]
        )
        value = (
            math.nan
            if reading is None
            else reading * (1 if rule["value_factor"] is None else rule["value_factor"])
        )
        templates = filter(None, rule["labels"] or [])
        label_pairs = [
            (
                sanitize_metric_name(expand_template(label["label_name"], match)),
                expand_template(label["label_value"], match),
            )
            for label in templates
        ]
        labels = sorted("=".join(pair) for pair in label_pairs if all(pair))
        if math.isfinite(value):
            metadata = (
                sample["ts"],
                sample["cluster_name"],
                sample["instance"],
                rule["rule_id"],
            )
            metrics.append(
                (
                    *metadata,
                    sanitize_metric_name(expand_template(rule["name_template"], match)),
                    labels,
                    rule["metric_type"],
                    value,
                )
            )
    return metrics


def group_by_series(metrics: list[tuple]) -> dict[tuple, dict[datetime, float]]:
    """Group samples by (cluster, name, instance, labels) in time order, keeping the maximum value per timestamp."""
    series = defaultdict(list)
    for ts, cluster, instance, _, name, labels, _, value in metrics:
        series[cluster, name, instance, tuple(labels)].append((ts, value))
    return {key: dict(sorted(samples)) for key, samples in series.items()}


def group_by_step(metrics: list[tuple]) -> dict[tuple, list[float]]:
    steps = defaultdict(list)
    for (cluster, name, *_), samples in group_by_series(metrics).items():
        for step, value in {
            floor_time(ts, STEP): value for ts, value in samples.items()
        }.items():
            steps[cluster, name, step].append(value)
    return steps


def metric_sum(tables: Tables) -> Iterator[tuple]:
    steps = group_by_step(
        [metric for metric in metric_relabel(tables) if metric[6] == "GAUGE"]
    )
    return (
        (*key, sum(values), len(values), sum(values) > 0)
        for key, values in steps.items()
    )


def metric_counter_rates(tables: Tables) -> Iterator[tuple]:
    windows = defaultdict(list)
    for key, samples in group_by_series(
        [metric for metric in metric_relabel(tables) if metric[6] == "COUNTER"]
    ).items():
        for (_, prev_value), (ts, value) in pairwise(samples.items()):
            increase = value if value < prev_value else value - prev_value
            windows[*key[:2], floor_time(ts, timedelta(minutes=15))].append(
                (increase, value < prev_value, key)
            )
    for window, entries in windows.items():
        increases, resets, series_keys = zip(*entries)
        yield *window, sum(increases), sum(increases) / 900, sum(resets), len(
            set(series_keys)
        )


def replication_alerting(tables: Tables) -> Iterator[tuple]:
    name = "broker_server_replicamanager_underreplicatedpartitions"
    labels = ("UnderReplicatedPartitions", "critical")
    steps = group_by_step(
        [metric for metric in metric_relabel(tables) if metric[4] == name]
    )
    sums = {
        (cluster, step): sum(values) for (cluster, _, step), values in steps.items()
    }
    for (cluster, active_since), value in sums.items():
        if value <= 0 or sums.get((cluster, active_since - STEP), 0) > 0:
            continue
        end = next(
            step
            for step in (active_since + i * STEP for i in count())
            if sums.get((cluster, step), 0) <= 0
        )
        if end - active_since < 5 * STEP:
            continue
        notification_times = (
            active_since + timedelta(seconds=70, hours=hours) for hours in count()
        )
        for i, ts in enumerate(takewhile(end.__gt__, notification_times)):
            yield cluster, active_since, ts, "repeat" if i else "firing", sums[
                cluster, floor_time(ts, STEP)
            ], *labels
        if any(
            sample_cluster == cluster and step >= end for sample_cluster, step in sums
        ):
            yield cluster, active_since, end, "resolved", None, *labels


def alert_group_messages(tables: Tables) -> Iterator[tuple]:
    name = "broker_server_replicamanager_underreplicatedpartitions"
    labels = [
        "alertname=UnderReplicatedPartitions",
        "component=broker",
        "severity=critical",
        "source=vmalert",
    ]
    steps = group_by_step(
        [metric for metric in metric_relabel(tables) if metric[4] == name]
    )
    active_since, firing = {}, defaultdict(dict)
    for (cluster, _, step), values in sorted(steps.items()):
        if sum(values) > 0:
            active_since[cluster, step] = active_since.get((cluster, step - STEP), step)
            if step - active_since[cluster, step] >= 4 * STEP:
                firing[step][cluster, active_since[cluster, step]] = sum(values)

    for group_start in [step for step in firing if step - STEP not in firing]:
        prev_firing = {}
        last_sent = group_start
        end = max(step for *_, step in steps) + STEP
        for ts in takewhile(
            end.__gt__,
            (group_start + timedelta(seconds=seconds) for seconds in count(10, 10)),
        ):
            current_firing = firing[floor_time(ts, STEP)]
            if (
                current_firing.keys() != prev_firing.keys()
                or ts - last_sent >= timedelta(hours=1)
            ):
                last_sent = ts
                for alert, value in (prev_firing | current_firing).items():
                    status = "firing" if alert in current_firing else "resolved"
                    yield ts, *alert, status, value, labels, f"Found {int(value)} under-replicated partitions."
            if not (prev_firing := current_firing):
                break


def alert_messages_stream(tables: Tables) -> Iterator[tuple]:
    name = "broker_server_replicamanager_underreplicatedpartitions"
    sample_times = [row[0] for row in metric_relabel(tables) if row[4] == name]
    messages = defaultdict(list)
    prev_firing = {}
    for ts, *alert in alert_group_messages(tables):
        messages[ts].append(alert)
    for message_number, ts in enumerate(sorted(messages), 1):
        firing = {
            cluster: value
            for cluster, _, status, value, *_ in messages[ts]
            if status == "firing"
        }
        transitions = sorted(firing.keys() - prev_firing.keys()), sorted(
            prev_firing.keys() - firing.keys()
        )
        trigger_sample_ts = min(
            (
                sample_ts
                for sample_ts in sample_times
                if sample_ts >= floor_time(ts, STEP) + STEP
            ),
            default=None,
        )
        yield ts, message_number, len(firing), sum(
            firing.values(), 0.0
        ), *transitions, trigger_sample_ts
        prev_firing = firing
