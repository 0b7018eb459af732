"""Reads the ``exporter_rules`` table from Prometheus JMX exporter YAML configuration files."""

from collections.abc import Mapping

import yaml
from pyspark.sql import DataFrame, SparkSession

from stallflow.schemas import TABLE_SCHEMAS


def read_exporter_rules(
    spark: SparkSession, config_paths: Mapping[str, str]
) -> DataFrame:
    """Read the rules from each job's configuration file, numbered in evaluation order."""
    rules = [
        (job, rule)
        for job, path in config_paths.items()
        for rule in yaml.safe_load(spark.read.text(path, wholetext=True).first().value)[
            "rules"
        ]
    ]
    rows = [
        (
            rule_id,
            job,
            rule["pattern"],
            rule["name"],
            [(str(name), str(value)) for name, value in rule.get("labels", {}).items()],
            rule.get("type", "UNTYPED"),
            *(
                float(rule[key]) if key in rule else None
                for key in ("valueFactor", "value")
            ),
        )
        for rule_id, (job, rule) in enumerate(rules, 1)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["exporter_rules"])
