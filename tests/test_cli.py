"""The command line drives the same jobs and reports."""

import os

import pytest

from ledgerline import cli
from ledgerline.plans import reports

from .conftest import tables


def test_ingest_then_report_from_loaded_tables(spark, scratch):
    path = tables("sf0.001")
    target = os.path.join(scratch, "dm")
    cli.main(["ingest", "--path", f"{path}/topic_records.parquet", "--target", target,
              "--checkpoint", os.path.join(scratch, "ck")])
    out = os.path.join(scratch, "report")
    cli.main(["report", "card_totals_by_type", "--tables", target, "--output", out, "--loaded"])
    got = {tuple(r) for r in spark.read.parquet(out).collect()}
    assert got == {tuple(r) for r in reports.card_totals_by_type(spark, path).collect()}


def test_copy_tables_command(spark, scratch):
    cli.main(["copy-tables", "--source-parquet", tables("odd"), "--target-parquet", scratch,
              "--tables", "asset_info,card_info"])
    assert sorted(os.listdir(scratch)) == ["asset_info.parquet", "card_info.parquet"]


def test_ingest_can_fail_on_unknown_types(spark, scratch):
    path = tables("sf0.01")
    with pytest.raises(Exception):
        cli.main(["ingest", "--path", f"{path}/topic_records.parquet", "--target",
                  os.path.join(scratch, "dm"), "--checkpoint", os.path.join(scratch, "ck"),
                  "--fail-on-unknown-type"])


def test_rows_per_file_sizes_outputs(spark, scratch):
    path = tables("sf0.01")
    target = os.path.join(scratch, "dm")
    cli.main(["ingest", "--path", f"{path}/topic_records.parquet", "--target", target,
              "--checkpoint", os.path.join(scratch, "ck"), "--rows-per-file", "500"])
    folder = os.path.join(target, "dm_v_tr_sa_mx", "batch_id=0")
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    rows = spark.read.parquet(os.path.join(target, "dm_v_tr_sa_mx")).count()
    assert len(files) == min(-(-rows // 500), 8)


def test_connector_settings_reach_the_connectors():
    """The account is made up for the test."""
    args = cli.parser().parse_args(["capture", "--kafka", "broker:9092", "--topic", "t", "--archive", "a", "--checkpoint", "c",
                                    "--kafka-option", "kafka.security.protocol=SASL_SSL",
                                    "--kafka-option", "kafka.sasl.jaas.config=Login required user=\"u\";"])
    assert cli._topic(args).options == {"kafka.security.protocol": "SASL_SSL",
                                        "kafka.sasl.jaas.config": "Login required user=\"u\";"}
    args = cli.parser().parse_args(["copy-tables", "--source-jdbc", "jdbc:x", "--source-option", "user=reader",
                                    "--target-parquet", "p", "--tables", "t"])
    assert cli._store(args.source_jdbc, args.source_parquet, args.source_option).properties == {"user": "reader"}


def test_databases_can_be_targets_and_read_in_ranges():
    """The account is made up for the test."""
    args = cli.parser().parse_args(["ingest", "--path", "p", "--target-jdbc", "jdbc:x", "--target-option", "user=writer", "--checkpoint", "c"])
    assert args.target is None and cli._store(args.target_jdbc, None, args.target_option).properties == {"user": "writer"}
    copy = ["copy-tables", "--source-jdbc", "jdbc:x", "--target-parquet", "p", "--tables", "t", "--partition-column", "etl_dt"]
    with pytest.raises(SystemExit):
        cli._source(cli.parser().parse_args(copy))
    store = cli._source(cli.parser().parse_args([*copy, "--lower-bound", "2024-01-01", "--upper-bound", "2024-06-30", "--partitions", "12"]))
    assert (store.partition_column, store.lower_bound, store.upper_bound, store.num_partitions) == ("etl_dt", "2024-01-01", "2024-06-30", 12)
