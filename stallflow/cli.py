"""Command-line interface: ``python -m stallflow list`` and ``python -m stallflow run JOB --data FOLDER``."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from stallflow import plans, topic_names
from stallflow.operators.shop_files import PROCESSED_SUFFIX
from stallflow.session import get_spark
from stallflow.sources.scratch import scratch_scope
from stallflow.sources.tables import make_table_loader, read_table_stream
from stallflow.sources.workspace import Workspace
from stallflow.streaming.client_feed import run_shop_feed_pipeline
from stallflow.streaming.files import (
    CsvPublisher,
    ShopPublisher,
    run_shop_index_pipeline,
)
from stallflow.streaming.text_index import TextIndex

Job = Callable[..., DataFrame]


def available_jobs() -> dict[str, Job]:
    """Return the jobs exported by the modules in :mod:`stallflow.plans`, keyed by name."""
    modules = (
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in available_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    with scratch_scope():
        result_df = options.action(get_spark(options.master), options)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--master",
        help="Spark master such as local[8]; leave it out under spark-submit",
    )
    common_args.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    workspace_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    workspace_args.add_argument(
        "--workspace", required=True, help="folder for topics, tables and checkpoints"
    )
    folder_args = argparse.ArgumentParser(add_help=False, parents=[workspace_args])
    folder_args.add_argument("folder", help="the drop folder")

    parser = argparse.ArgumentParser(
        prog="stallflow", description="Jobs for marketplace and messaging event data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs on input tables")

    run_cmd = subparsers.add_parser(
        "run", parents=[common_args], help="run a job on a folder of input tables"
    )
    run_cmd.add_argument("job", choices=available_jobs(), metavar="JOB")
    run_cmd.add_argument("--data", required=True, help="folder of input tables")
    run_cmd.add_argument(
        "--workspace",
        help="folder for what the job writes; a second run there resumes the first",
    )
    run_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run_cmd.set_defaults(action=_run_job)

    publish_shop_cmd = subparsers.add_parser(
        "publish-shop",
        parents=[folder_args],
        help="publish and archive the shops' JSON files",
    )
    publish_shop_cmd.add_argument("--topic", default=topic_names.RAW_PRODUCTS)
    publish_shop_cmd.add_argument("--processed-suffix", default=PROCESSED_SUFFIX)
    publish_shop_cmd.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep watching the folder"
    )
    publish_shop_cmd.set_defaults(action=_publish_shop)

    index_shop_cmd = subparsers.add_parser(
        "index-shop",
        parents=[folder_args],
        help="carry the shops' files into the search index",
    )
    index_shop_cmd.add_argument(
        "--data", required=True, help="folder that holds the table word_updates"
    )
    index_shop_cmd.set_defaults(action=_index_shop)

    feed_shop_cmd = subparsers.add_parser(
        "feed-shop",
        parents=[folder_args],
        help="answer all searches from the shops' files",
    )
    feed_shop_cmd.add_argument(
        "--data",
        required=True,
        help="folder that holds the tables word_updates and search_requests",
    )
    feed_shop_cmd.set_defaults(action=_feed_shop)

    index_topic_cmd = subparsers.add_parser(
        "index-topic",
        parents=[workspace_args],
        help="add a topic's new records to the full-text index",
    )
    index_topic_cmd.add_argument("--topic", default=topic_names.CLEAN_PRODUCTS)
    index_topic_cmd.set_defaults(action=_index_topic)

    search_cmd = subparsers.add_parser(
        "search", parents=[workspace_args], help="search the full-text index"
    )
    search_cmd.add_argument("terms", nargs="+", metavar="TERM")
    search_cmd.add_argument("--limit", type=int, default=10)
    search_cmd.set_defaults(action=_search)

    publish_csv_cmd = subparsers.add_parser(
        "publish-csv",
        parents=[folder_args],
        help="publish the rows of CSV files as JSON",
    )
    publish_csv_cmd.add_argument(
        "--schema", required=True, help="such as 'id bigint NOT NULL, name string'"
    )
    publish_csv_cmd.add_argument("--topic", required=True)
    publish_csv_cmd.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep watching the folder"
    )
    publish_csv_cmd.set_defaults(action=_publish_csv)
    return parser


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = available_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    configurable_params = parameters.keys() - {"spark", "data_dir", "workspace"}
    job_kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in options.set):
        if name not in configurable_params:
            raise SystemExit(
                f"{options.job} has no parameter {name!r}; it has: {', '.join(sorted(configurable_params)) or 'none'}"
            )
        job_kwargs[name] = _parse_value(raw_value, parameters[name].default)
    if options.workspace:
        if "workspace" not in parameters:
            raise SystemExit(
                f"{options.job} writes nothing but its result, so it takes no workspace"
            )
        job_kwargs["workspace"] = Workspace(spark, options.workspace)
    return job(spark, options.data, **job_kwargs)


def _parse_value(raw_value: str, default: object) -> object:
    """Parse a parameter based on its default's type: as a string, an ISO timestamp (UTC if naive), or JSON."""
    if default is None or isinstance(default, str):
        return raw_value
    if isinstance(default, datetime):
        timestamp = datetime.fromisoformat(raw_value)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return json.loads(raw_value)


def _publish_shop(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    publisher = ShopPublisher(
        Workspace(spark, options.workspace),
        options.folder,
        options.topic,
        options.processed_suffix,
    )
    return (
        publisher.watch(options.every) if options.every else publisher.publish_folder()
    ).manifest.read()


def _index_shop(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    load_updates = make_table_loader(spark, options.data, "word_updates")
    return run_shop_index_pipeline(
        Workspace(spark, options.workspace), options.folder, load_updates
    ).documents.read()


def _feed_shop(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    load_updates = make_table_loader(spark, options.data, "word_updates")
    request_stream = read_table_stream(spark, options.data, "search_requests")
    feed = run_shop_feed_pipeline(
        Workspace(spark, options.workspace),
        options.folder,
        load_updates,
        request_stream,
    )
    return feed.serve(datetime.now(UTC))


def _index_topic(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = Workspace(spark, options.workspace)
    return TextIndex(workspace).run(workspace.topics.stream(options.topic)).documents()


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    terms_df = spark.createDataFrame(zip(options.terms), "search_term string")
    return (
        TextIndex(Workspace(spark, options.workspace))
        .search(terms_df, options.limit)
        .orderBy("search_term", "rank")
    )


def _publish_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = Workspace(spark, options.workspace)
    CsvPublisher(workspace, options.folder, options.schema, options.topic).watch(
        options.every
    )
    return workspace.topics.read(options.topic)
