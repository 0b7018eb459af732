"""Kafka source and sink. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    create_map,
    isnull,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_arrays,
    reverse,
    transform,
    when,
    xxhash64,
)

from stallflow import topic_names
from stallflow.functions.text import decode_utf8_lossy

StartPosition = Literal["earliest", "latest"]

_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}


@dataclass(frozen=True)
class TlsConfig:
    """Truststore and, for mutual TLS, keystore settings. Falls back to the JVM's default truststore."""

    truststore: str | None = None
    truststore_password: str | None = field(default=None, repr=False)
    keystore: str | None = None
    keystore_password: str | None = field(default=None, repr=False)
    store_type: str = "JKS"

    def settings(self) -> dict[str, str | None]:
        return {
            "ssl.truststore.location": self.truststore,
            "ssl.truststore.password": self.truststore_password,
            "ssl.truststore.type": self.truststore and self.store_type,
            "ssl.keystore.location": self.keystore,
            "ssl.keystore.password": self.keystore_password,
            "ssl.keystore.type": self.keystore and self.store_type,
        }


@dataclass(frozen=True)
class SaslConfig:
    username: str
    password: str = field(repr=False)
    mechanism: str = "SCRAM-SHA-512"

    def settings(self) -> dict[str, str]:
        credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
        return {
            "sasl.mechanism": self.mechanism,
            "sasl.jaas.config": f"{_LOGIN_MODULES[self.mechanism]} required {credentials};",
        }


@dataclass(frozen=True)
class KafkaConnection:
    """Cluster connection settings, with optional TLS and SASL. ``extra`` holds additional Kafka client settings."""

    bootstrap_servers: str
    tls: TlsConfig | None = None
    sasl: SaslConfig | None = None
    extra: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        settings = {
            "bootstrap.servers": self.bootstrap_servers,
            "security.protocol": ("SASL_" if self.sasl else "")
            + ("SSL" if self.tls else "PLAINTEXT"),
            **(self.tls.settings() if self.tls else {}),
            **(self.sasl.settings() if self.sasl else {}),
            **self.extra,
        }
        return {
            f"kafka.{name}": value
            for name, value in settings.items()
            if value is not None
        }


@dataclass(frozen=True)
class KafkaTopics:
    """Reads and writes Kafka topics. A retried commit is resent, so delivery is at-least-once.

    ``unordered_topics`` lists topics that don't need per-key ordering, so their hot keys can be spread across tasks.
    """

    spark: SparkSession
    connection: KafkaConnection
    group: str | None = None
    start: StartPosition = "earliest"
    max_records_per_batch: int | None = None
    unordered_topics: tuple[str, ...] = (topic_names.SEARCHES,)

    def publish(self, records_df: DataFrame, commit_id: str) -> None:
        options = {
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.connection.options(),
        }
        to_kafka_rows(records_df, commit_id, self.unordered_topics).write.format(
            "kafka"
        ).options(**options).save()

    def read(self, *topics: str) -> DataFrame:
        return self._read(subscribe=",".join(topics))

    def read_matching(self, pattern: str) -> DataFrame:
        return self._read(subscribePattern=pattern)

    def stream(self, *topics: str) -> DataFrame:
        return self._stream(subscribe=",".join(topics))

    def stream_matching(self, pattern: str) -> DataFrame:
        """Stream every topic whose name fully matches ``pattern``, including topics created later."""
        return self._stream(subscribePattern=pattern)

    def stream_options(self) -> dict[str, str]:
        options = {
            "includeHeaders": "true",
            "startingOffsets": self.start,
            "kafka.group.id": self.group,
            "maxOffsetsPerTrigger": self.max_records_per_batch,
            "minPartitions": self.spark.sparkContext.defaultParallelism,
            **self.connection.options(),
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def _read(self, **subscription: str) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.connection.options(), **subscription
        )
        return from_kafka_rows(reader.option("includeHeaders", "true").load())

    def _stream(self, **subscription: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.stream_options(), **subscription
        )
        return from_kafka_rows(reader.load())


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the topic log schema, keeping the last value of any duplicate header."""
    reversed_headers = reverse("headers")
    header_names = array_distinct(reversed_headers["key"])
    header_values = transform(
        header_names,
        lambda name: decode_utf8_lossy(
            F.filter(reversed_headers, lambda entry: entry["key"] == name)[0]["value"]
        ),
    )
    return df.select(
        "topic",
        col("partition").alias("partition_id"),
        col("offset").alias("record_offset"),
        when(col("timestampType") >= 0, col("timestamp")).alias("ts"),
        (col("timestampType") + 1).alias("ts_type"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        map_from_arrays(header_names, header_values).alias("headers"),
    )


def to_kafka_rows(
    records_df: DataFrame, commit_id: str, unordered_topics: tuple[str, ...] = ()
) -> DataFrame:
    """Convert outgoing records to Kafka connector rows, with a ``commit`` header so consumers can detect resends.

    Kafka only guarantees ordering per producer, so each key is sent by a single task. Records with a null key or in
    ``unordered_topics`` are salted to spread them across tasks.
    """
    salt = when(
        isnull("record_key") | col("topic").isin(list(unordered_topics)),
        xxhash64("send_order"),
    )
    record_headers = map_filter(
        coalesce("headers", create_map()), lambda name, _: name != "commit"
    )
    headers = map_entries(
        map_concat(record_headers, create_map(lit("commit"), lit(commit_id)))
    )
    return (
        records_df.repartition("topic", "record_key", salt)
        .sortWithinPartitions("send_order")
        .select(
            "topic",
            col("partition_id").alias("partition"),
            col("record_key").alias("key"),
            col("record_value").alias("value"),
            headers.cast("array<struct<key: string, value: binary>>").alias("headers"),
        )
    )


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
