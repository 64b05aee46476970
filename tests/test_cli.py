"""End-to-end tests that run every CLI command on a new feed defined only by a JSON spec.

The CSV data is synthetic.
"""

import json

import pytest

from changeflow import cli
from changeflow.sources.lakehouse import TableName
from tests.support import collect_multiset, make_df, hour, write_landing_file

STOCK_TABLE = TableName("dev_bronze", "shop", "stock")
SPEC = {
    "columns": {
        "sku": "string",
        "revision": "int",
        "units": "int",
        "operation_type": "string",
        "_ingestion_time": "timestamp_ntz",
    },
    "keys": ["sku"],
    "sequence": "revision",
    "except_columns": ["operation_type"],
}
CHANGES_CSV = "SKU,REVISION,UNITS,OPERATION_TYPE\na,2,7,U\nb,2,0,D\n"
BRONZE_ARGS = "--layer dev_bronze --schema shop --table stock"
SILVER_ARGS = "--layer dev_silver --schema shop --table stock"
BRONZE_TO_SILVER_ARGS = "--source-layer dev_bronze --target-layer dev_silver --schema shop --table stock --spec SPEC"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner for a lakehouse with a snapshot exported to its landing directory."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    spec_path = tmp_path / "stock.json"
    snapshot_path = tmp_path / "snapshot"
    spec_path.write_text(json.dumps(SPEC))
    columns = {"sku": "string", "revision": "int", "units": "int"}
    make_df(spark, [("a", 1, 5), ("b", 1, 6)], columns).write.parquet(
        str(snapshot_path)
    )

    def run_command(command):
        cli.main(
            [*command.replace("SPEC", str(spec_path)).split(), "--root", str(tmp_path)]
        )

    run_command(f"export Stock={snapshot_path}")
    return run_command


def stock(lake, *columns):
    return set(
        collect_multiset(
            lake.open(TableName("dev_silver", "shop", "stock")).read(), "sku", *columns
        )
    )


@pytest.mark.parametrize(
    "job",
    [
        f"stream {BRONZE_TO_SILVER_ARGS}",
        f"batch {BRONZE_TO_SILVER_ARGS} --control-layer dev_checkpoints",
        f"batch {BRONZE_TO_SILVER_ARGS} --control-layer dev_checkpoints --span-hours 1 --load-by-load",
        f"rebuild {BRONZE_TO_SILVER_ARGS}",
        "chain --environment dev --schema shop --table stock --spec SPEC --job streaming",
    ],
    ids=lambda command: command.split()[0],
)
def test_silver_job_applies_updates_and_deletes(run, lake, job):
    run(f"ingest {BRONZE_ARGS}")
    run(job)
    write_landing_file(lake, "changes.csv", CHANGES_CSV, STOCK_TABLE)
    run("ingest-all --layer dev_bronze --schema shop")
    run(job)
    assert stock(lake, "units") == {("a", 7)}


def test_flow_and_maintenance_commands(spark, run, lake, capsys):
    write_landing_file(lake, "changes.csv", CHANGES_CSV, STOCK_TABLE)
    run(f"ingest {BRONZE_ARGS} --spec SPEC")
    run(f"compact {BRONZE_ARGS}")
    run(f"flow {BRONZE_TO_SILVER_ARGS} --max-files 2")
    assert stock(lake, "_deleted") == {("a", False), ("b", True)}

    run(f"purge {SILVER_ARGS} --spec SPEC --before 9999-01-01")
    run(f"recluster {SILVER_ARGS} --spec SPEC")
    assert stock(lake) == {("a",)}

    run(f"publish {SILVER_ARGS}")
    assert collect_multiset(spark.table(capsys.readouterr().out.strip()), "units") == {
        (7,): 1
    }
    run(f"add-columns {SILVER_ARGS} Note=string")
    assert stock(lake, "note") == {("a", None)}

    run(
        f"rollback {BRONZE_TO_SILVER_ARGS} --day {lake.log(STOCK_TABLE).last_ingestion().date()}"
    )
    assert stock(lake) == set()


def test_stream_reads_external_parquet_as_bronze(spark, run, lake, tmp_path):
    make_df(spark, [("z", 1, 9, "I", hour(1))], SPEC["columns"]).write.parquet(
        f"{tmp_path}/theirs"
    )
    run(f"stream {BRONZE_TO_SILVER_ARGS} --source-path {tmp_path}/theirs")
    assert stock(lake, "units") == {("z", 9)}


def test_unknown_spec_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main([*f"flow {BRONZE_TO_SILVER_ARGS}".split(), "--root", "unused"])
    assert "--spec" in capsys.readouterr().err
