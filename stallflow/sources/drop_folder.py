"""Drop folders where shops and other senders upload files for ingestion.

Spark's file sources skip empty files and names that start with a dot or an underscore, and fail on names with a colon.
Senders produce all of these, so the folder is listed into a DataFrame and executors open the files directly.
"""

import os
import re
import stat
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import batched
from pathlib import PurePosixPath
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, concat, expr, lit

from stallflow.functions.text import try_decode_utf8
from stallflow.operators.sizing import target_task_count
from stallflow.sources.folder import Folder

FILE_LISTING_SCHEMA = "file_name string, modified_ns bigint, size bigint"

_FILE_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20


@dataclass(frozen=True)
class DropFolder:
    """The files with a given extension in a folder, excluding subfolders."""

    folder: Folder
    extension: str

    def __post_init__(self) -> None:
        self.folder.require()

    def listing(self) -> DataFrame:
        """Return one ``FILE_LISTING_SCHEMA`` row per file. Every action lists the folder again, so store the result.

        For a mounted folder, file names are streamed and then rebalanced across tasks to parallelize the slow ``stat``
        calls. For an object store, Arrow returns the whole listing at once, including modification times and sizes.
        """
        uri, extension = self._uri(), self.extension
        local_path = FileSystem.from_uri(uri)[1] if uri.startswith("file:") else None
        seed_df = self.folder.spark.range(1, numPartitions=1)

        def to_record_batches(files: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
            for chunk in batched(files, _FILE_NAMES_PER_BATCH):
                yield pa.record_batch(
                    dict(zip(("file_name", "modified_ns", "size"), zip(*chunk)))
                )

        def list_objects(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(uri)
            entries = file_system.get_file_info(FileSelector(root))
            files = (
                entry
                for entry in entries
                if entry.is_file and entry.base_name.endswith(extension)
            )
            return to_record_batches(
                (file.base_name, file.mtime_ns, file.size) for file in files
            )

        def list_file_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with os.scandir(local_path) as entries:
                yield from to_record_batches(
                    (entry.name,) for entry in entries if entry.name.endswith(extension)
                )

        def stat_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[str, int, int]]:
            for name in (
                name for batch in batches for name in batch["file_name"].to_pylist()
            ):
                with suppress(FileNotFoundError):
                    if stat.S_ISREG(
                        (file_stat := os.stat(f"{local_path}/{name}")).st_mode
                    ):
                        yield name, file_stat.st_mtime_ns, file_stat.st_size

        if local_path is None:
            return seed_df.mapInArrow(list_objects, FILE_LISTING_SCHEMA)
        names_df = seed_df.mapInArrow(list_file_names, "file_name string").hint(
            "rebalance", "file_name"
        )
        return names_df.mapInArrow(
            lambda batches: to_record_batches(stat_files(batches)), FILE_LISTING_SCHEMA
        )

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Add ``file_path``, ``modified_at`` and ``content`` (null unless valid UTF-8) to rows of :meth:`listing`.

        Files modified or deleted since they were listed are skipped, so a reread never returns different contents.
        """
        files_df = self.read_ranges(
            listing_df.withColumns({"start": lit(0), "end": col("size")})
        ).drop("start", "end")
        return files_df.filter("content IS NOT NULL").withColumn(
            "content", try_decode_utf8("content")
        )

    def read_ranges(self, ranges_df: DataFrame) -> DataFrame:
        """Like :meth:`read`, but for raw ``[start, end)`` byte ranges. Modified or deleted files have null content."""
        uri = self._uri()

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(uri)

            def read_range(file_range: dict) -> bytes | None:
                path = f"{root}/{file_range['file_name']}"
                try:
                    with file_system.open_input_file(path) as input_file:
                        data = input_file.read_at(
                            file_range["end"] - file_range["start"],
                            min(file_range["start"], input_file.size()),
                        )
                except FileNotFoundError:
                    return None
                current_info = file_system.get_file_info(path)
                return (
                    data
                    if (current_info.mtime_ns, current_info.size)
                    == (file_range["modified_ns"], file_range["size"])
                    else None
                )

            for batch in batches:
                chunk_ids = (
                    batch["end"].to_numpy() - batch["start"].to_numpy()
                ).cumsum() // _BYTES_PER_BATCH
                for chunk in (
                    batch.filter(chunk_ids == chunk_id)
                    for chunk_id in sorted(set(chunk_ids))
                ):
                    contents = pa.array(map(read_range, chunk.to_pylist()), pa.binary())
                    yield chunk.append_column("content", contents)

        repartitioned_df = ranges_df.repartition(
            target_task_count(self.folder.spark), "file_name", "start"
        )
        output_schema = ranges_df.withColumn("content", lit(None).cast("binary")).schema
        return repartitioned_df.mapInArrow(read_files, output_schema).withColumns(
            {
                "file_path": concat(
                    lit(f"{PurePosixPath(unquote(uri)).name}/"), "file_name"
                ),
                "modified_at": expr("timestamp_micros(modified_ns DIV 1000)"),
            }
        )

    def archive(self, moves_df: DataFrame) -> None:
        """Move files within the folder, on the executors. ``moves_df`` holds the relative source and target paths.

        A move whose target exists is treated as already done and skipped, so nothing is ever overwritten.
        """
        uri = self._uri()

        def move_files(rows: Iterable[Row]) -> None:
            file_system, root = FileSystem.from_uri(uri)
            for source_path, target_path in rows:
                source, target = file_system.get_file_info(
                    [f"{root}/{source_path}", f"{root}/{target_path}"]
                )
                if source.is_file and not target.is_file:
                    file_system.create_dir(target.path.rpartition("/")[0])
                    file_system.move(source.path, target.path)

        moves_df.foreachPartition(move_files)

    def _uri(self) -> str:
        return re.sub("^s3a:", "s3:", self.folder.uri())
