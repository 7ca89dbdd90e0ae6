"""Tests for the CLI, shared folder resolution, overwrite protection and concurrent jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom import cli, workspace
from riskloom.concurrency import map_concurrently
from riskloom.plans import portfolio
from riskloom.sources.tables import write_table
from tests.support import read_arrow


def create_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = create_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.scratch_path(session, "job").startswith("hdfs:///shared/job-")
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(create_stub_session("yarn", {}))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
@pytest.mark.parametrize("theirs", ["", "/notes.txt", "/partners.csv"])
def test_write_table_does_not_overwrite_unrelated_files(
    spark, tmp_path, file_format, theirs
):
    existing_file = tmp_path / f"table.{file_format}{theirs}"
    existing_file.parent.mkdir(exist_ok=True)
    existing_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path), "table", file_format)
    assert existing_file.read_text() == "keep me"


def test_concurrent_jobs_preserve_order_and_propagate_local_properties_and_errors(
    spark,
):
    context = spark.sparkContext
    context.setLocalProperty("team", "risk")
    results = map_concurrently(
        spark, lambda n: (n, context.getLocalProperty("team")), range(30)
    )
    assert results == [(n, "risk") for n in range(30)]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0, 2])


def test_report_command_writes_scored_and_defaulters_tables(spark, folder, tmp_path):
    args = cli.parse_arguments(["report", folder, str(tmp_path)])
    output_dir = str(tmp_path / Path(folder).name)
    outcome_counts = {
        row.result: row.applications for row in args.job(spark, args).collect()
    }
    scored = read_arrow(output_dir, portfolio.SCORED_TABLE)
    assert len(scored) == sum(outcome_counts.values())
    assert {"predicted", "result", "ext_source_2"} <= set(scored.column_names)
    defaulters = read_arrow(output_dir, portfolio.DEFAULTERS_TABLE)
    assert len(defaulters) == outcome_counts["TP"] + outcome_counts["FP"]


@pytest.mark.parametrize(
    "words", [[], ["train", "only-input"], ["refresh", "in", "out"]]
)
def test_cli_exits_on_missing_arguments(words):
    with pytest.raises(SystemExit):
        cli.parse_arguments(words)
