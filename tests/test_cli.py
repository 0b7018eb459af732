"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from stallflow.cli import available_jobs, main
from stallflow.sources.topics import to_producer_records
from tests.support import events, frame


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == available_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_accepts_parameters_and_writes_output(tables, tmp_path):
    output = tmp_path / "feed"
    main(
        [
            "run",
            "client_feed",
            "--data",
            tables.path,
            "--set",
            "client_id=123",
            "--set",
            "limit=2",
            "--output",
            str(output),
        ]
    )
    assert pq.read_table(output)["client_id"].to_pylist() == ["123", "123"]


def test_unknown_parameter_error_lists_valid_parameters(tables):
    with pytest.raises(SystemExit, match="client_id, limit"):
        main(["run", "client_feed", "--data", tables.path, "--set", "client=1"])


@pytest.mark.parametrize(
    "command", [["run", "product_gate_stream", "--data"], ["publish-shop"]]
)
def test_missing_input_folder_raises_error(workspace, tmp_path, command):
    with pytest.raises(FileNotFoundError, match="typo"):
        main([*command, str(tmp_path / "typo"), "--workspace", workspace.root.path])


def test_search_reads_index_built_by_index_topic(spark, workspace, capsys):
    products = frame(
        spark,
        "chat_messages",
        events({"content": f'{{"name":"{name}"}}'} for name in ("Lamp", "Chair")),
    )
    workspace.topics.publish(
        to_producer_records(products, "shop-clear", "message_id", "content"), "only"
    )
    main(["index-topic", "--workspace", workspace.root.path])
    capsys.readouterr()
    main(["search", "a lamp", "--workspace", workspace.root.path])
    stdout = capsys.readouterr().out
    assert "Lamp" in stdout and "Chair" not in stdout
