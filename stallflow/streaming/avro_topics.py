"""Jobs that publish rows as framed Avro with registered schemas and consume topics with mixed schema versions."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from stallflow.functions.avro import frame_schema_id
from stallflow.functions.avro_records import decode_frame, encode_frame
from stallflow.functions.avro_schemas import (
    AvroField,
    AvroType,
    IncompatibleSchemaError,
    cast_to_schema,
    conforms_to_schema,
    parse_schema_versions,
    resolved,
)
from stallflow.operators.sizing import repartition_if_needed
from stallflow.operators.topic_logs import value_size, with_headers
from stallflow.schemas import EVENT_ORDER_COLUMNS
from stallflow.sources.stored import AppendTable
from stallflow.sources.topics import to_producer_records
from stallflow.sources.workspace import Workspace
from stallflow.streaming.job import LogConsumer, StreamJob, cached

SchemaDocuments = Mapping[int, str | Mapping]

_RECORD_SCHEMA = """
    topic string, partition_id int, record_offset bigint, ts timestamp, record_key binary, record_value binary,
    headers map<string, string>, schema_id int"""


class AvroPublisher(StreamJob):
    """Serializes and publishes each event with the schema selected by ``schema_id``, by default the latest.

    Each record field comes from the column with the same name, or from its default if that column is missing. An event
    that fails validation goes to ``quarantine`` with its first ``bad_field``, which is ``schema_id`` if the schema is
    not registered.
    """

    def __init__(
        self,
        workspace: Workspace,
        topic: str,
        schemas: SchemaDocuments,
        key: str,
        schema_id: Column | None = None,
    ):
        super().__init__(workspace, f"avro_publisher_{topic}")
        self.topic = topic
        self.schemas = parse_schema_versions(schemas)
        self.key = key
        self.schema_id = lit(max(schemas)) if schema_id is None else schema_id
        self.quarantine = AppendTable(
            self.tables / "quarantine",
            "seq bigint, schema_id int, bad_field string, event string",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        errors = [
            when(
                isnull("schema_id") | ~col("schema_id").isin(*self.schemas), "schema_id"
            )
        ]
        frames = []
        for schema_id, schema in self.schemas.items():
            uses_schema, record = col("schema_id") == schema_id, self._record(
                schema, batch.columns
            )
            errors += [
                when(
                    uses_schema & ~conforms_to_schema(record[field.name], field.type),
                    field.name,
                )
                for field in schema.fields
            ]
            frames.append(
                encode_frame(
                    when(uses_schema, cast_to_schema(record, schema)), schema, schema_id
                )
            )

        metadata_columns = (
            *EVENT_ORDER_COLUMNS,
            col(self.key).alias("key"),
            self.schema_id.alias("schema_id"),
        )
        events = repartition_if_needed(batch).select(
            *metadata_columns, struct("*").alias("event")
        )
        validated = events.withColumn("bad_field", coalesce(*errors))
        is_invalid = isnotnull("bad_field")
        output_columns = {
            "frame": coalesce(*frames),
            "event": when(is_invalid, to_json("event")),
        }
        with cached(validated.withColumns(output_columns)) as encoded:
            self.publish(
                to_producer_records(
                    encoded.filter(~is_invalid),
                    self.topic,
                    "key",
                    "frame",
                    headers=["seq"],
                ),
                batch_id,
            )
            self.quarantine.append(encoded.filter(is_invalid), batch_id)

    @staticmethod
    def _record(schema: AvroType, columns: list[str]) -> Column:
        def get_field_value(field: AvroField) -> Column:
            use_default = field.name not in columns and field.default is not None
            return (
                field.default_value() if use_default else col("event")[field.name]
            ).alias(field.name)

        return struct(*map(get_field_value, schema.fields))


class AvroConsumer(LogConsumer):
    """Decodes each frame with its writer schema, resolves it to ``reader_schema`` and appends it to ``records``.

    The decoded value is in the ``record`` column. Records that can't be decoded go to ``quarantine`` as ``empty``,
    ``not_framed``, ``unknown_schema``, ``incompatible_schema`` or ``corrupt``.
    """

    def __init__(
        self,
        workspace: Workspace,
        group: str,
        schemas: SchemaDocuments,
        reader_schema: str | Mapping,
    ):
        super().__init__(workspace, f"avro_consumer_{group}")
        self.schemas = parse_schema_versions(schemas)
        self.reader = AvroType.parse(reader_schema)
        self._readings: dict[int, Column] = {}
        for schema_id, writer_schema in self.schemas.items():
            with suppress(IncompatibleSchemaError):
                self._readings[schema_id] = resolved(
                    col(f"written_{schema_id}"), writer_schema, self.reader
                )
        if not self._readings:
            raise IncompatibleSchemaError(
                "the reader's schema can read none of the registered ones"
            )
        record_type = self.reader.spark_type().simpleString()
        self.records = AppendTable(
            self.tables / "records", f"{_RECORD_SCHEMA}, record {record_type}"
        )
        self.quarantine = AppendTable(
            self.tables / "quarantine", f"{_RECORD_SCHEMA}, problem string"
        )

    def decode(self, log: DataFrame) -> DataFrame:
        """Decode any topic log, adding ``schema_id`` and either the ``record`` or the failure reason in ``problem``."""
        schema_id = col("schema_id")
        writer_columns = {
            f"written_{writer_id}": decode_frame(
                when(schema_id == writer_id, col("record_value")),
                self.schemas[writer_id],
            )
            for writer_id in self._readings
        }
        failure_reason = (
            when(value_size() == 0, "empty")
            .when(schema_id.isNull(), "not_framed")
            .when(~schema_id.isin(*self.schemas), "unknown_schema")
            .when(~schema_id.isin(*self._readings), "incompatible_schema")
            .when(isnull("record"), "corrupt")
        )
        decoded = log.withColumn(
            "schema_id", frame_schema_id("record_value")
        ).withColumns(writer_columns)
        with_record = decoded.withColumn(
            "record", coalesce(*self._readings.values())
        ).drop(*writer_columns)
        return with_record.withColumn("problem", failure_reason)

    def consume(self, records: DataFrame, batch_id: int) -> None:
        with cached(self.decode(with_headers(records))) as decoded:
            self.records.append(decoded.filter("problem IS NULL"), batch_id)
            self.quarantine.append(decoded.filter("problem IS NOT NULL"), batch_id)
