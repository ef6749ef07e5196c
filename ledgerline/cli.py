"""Command line for the jobs, for use with spark-submit:

    spark-submit --py-files ledgerline.zip ledgerline/__main__.py ingest --kafka broker:9092 --topic kafka --target hdfs:///dm --checkpoint hdfs:///ckpt/ingest
    python -m ledgerline report card_totals_by_type --tables /data/banking --output /reports/card_totals
"""

from __future__ import annotations

import argparse
from dataclasses import replace

from pyspark.sql import SparkSession

from ledgerline.plans import accounts, contacts, customers, loads, reports, reviews, warehouse
from ledgerline.plans.inputs import LoadedTables
from ledgerline.session import configure
from ledgerline.sources.topic import TopicRef
from ledgerline.sources.warehouse import TableStore
from ledgerline.streaming import capture, ingest, repairs

REPORT_MODULES = (reports, loads, contacts, warehouse, customers, accounts, reviews)


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not name or not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _topic(args, prefix: str = "") -> TopicRef:
    path = getattr(args, f"{prefix}path")
    if path:
        return TopicRef.files(path)
    return TopicRef.kafka(getattr(args, f"{prefix}kafka"), getattr(args, f"{prefix}topic"),
                          **dict(getattr(args, f"{prefix}kafka_option")))


def _store(url: str | None, path: str | None, options: list[tuple[str, str]]) -> TableStore:
    return TableStore.jdbc(url, **dict(options)) if url else TableStore.parquet(path)


def _source(args) -> TableStore:
    """The store to copy from; a JDBC one is read in ranges of a column if the options name one."""
    store = _store(args.source_jdbc, args.source_parquet, args.source_option)
    ranges = (args.partition_column, args.lower_bound, args.upper_bound, args.partitions)
    if ranges == (None,) * 4:
        return store
    if None in ranges or not args.source_jdbc:
        raise SystemExit("range reads need --source-jdbc, --partition-column, --lower-bound, --upper-bound and --partitions")
    return replace(store, partition_column=ranges[0], lower_bound=ranges[1], upper_bound=ranges[2], num_partitions=ranges[3])


def _stream_options(args) -> dict:
    opts = {"available_now": not args.continuous}
    if args.continuous:
        opts["processing_time"] = args.interval
    if args.max_records:
        opts["max_records_per_trigger"] = args.max_records
    return opts


def _add_topic(p: argparse.ArgumentParser, prefix: str = "") -> None:
    p.add_argument(f"--{prefix}path", help="folder of Kafka-shaped Parquet records")
    p.add_argument(f"--{prefix}kafka", help="Kafka bootstrap servers")
    p.add_argument(f"--{prefix}topic", help="Kafka topic")
    p.add_argument(f"--{prefix}kafka-option", type=_setting, action="append", default=[], metavar="NAME=VALUE",
                   help="Kafka setting such as kafka.security.protocol=SASL_SSL; may be repeated")


def _add_stream(p: argparse.ArgumentParser) -> None:
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--continuous", action="store_true", help="keep running instead of stopping at the end")
    p.add_argument("--interval", default="60 seconds", help="trigger interval when continuous")
    p.add_argument("--max-records", type=int, help="cap on Kafka records read per micro-batch")


def parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="ledgerline")
    sub = ap.add_subparsers(dest="command", required=True)
    p = sub.add_parser("capture", help="archive a topic into normal/special line folders")
    _add_topic(p)
    p.add_argument("--archive", required=True)
    _add_stream(p)
    p = sub.add_parser("replay", help="publish the normal archive to a topic")
    p.add_argument("--archive", required=True)
    _add_topic(p, "target-")
    p = sub.add_parser("ingest", help="load the event topic into the detail tables")
    _add_topic(p)
    target = p.add_mutually_exclusive_group(required=True)
    target.add_argument("--target", help="folder of detail tables")
    target.add_argument("--target-jdbc", help="database that holds the detail tables; a repeated batch is appended again")
    p.add_argument("--target-option", type=_setting, action="append", default=[], metavar="NAME=VALUE",
                   help="JDBC setting of the target such as driver, user or password; may be repeated")
    p.add_argument("--rows-per-file", type=int, default=ingest.ROWS_PER_FILE,
                   help="most rows per output file of a micro-batch")
    p.add_argument("--fail-on-unknown-type", action="store_true",
                   help="fail the job on an unregistered event type instead of quarantining it")
    _add_stream(p)
    p = sub.add_parser("reprocess", help="load the quarantined messages of an ingest folder that can be repaired")
    p.add_argument("--target", required=True, help="folder of detail tables")
    p = sub.add_parser("copy-tables", help="copy and clean warehouse tables")
    p.add_argument("--source-jdbc")
    p.add_argument("--source-parquet")
    p.add_argument("--target-jdbc")
    p.add_argument("--target-parquet")
    for side in ("source", "target"):
        p.add_argument(f"--{side}-option", type=_setting, action="append", default=[], metavar="NAME=VALUE",
                       help=f"JDBC setting of the {side} such as driver, user or password; may be repeated")
    p.add_argument("--tables", required=True, help="comma-separated table names")
    p.add_argument("--partition-column", help="numeric, date or timestamp column by whose ranges a JDBC source is read in parallel")
    p.add_argument("--lower-bound", help="where the first range ends and the others begin")
    p.add_argument("--upper-bound", help="where the last range begins, about")
    p.add_argument("--partitions", type=int, help="number of ranges, which is the number of connections")
    p = sub.add_parser("report", help="run one report over a folder of source tables")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--loaded", action="store_true",
                   help="read the detail tables that ingest wrote to --tables, not the topic")
    p.add_argument("--output", help="write Parquet here instead of showing the result")
    return ap


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"ledgerline-{args.command}").getOrCreate())
    if args.command == "capture":
        q = capture.start_capture(spark, _topic(args), args.archive, args.checkpoint, **_stream_options(args))
        q.awaitTermination()
    elif args.command == "replay":
        capture.replay_archive(spark, args.archive, _topic(args, "target_"))
    elif args.command == "ingest":
        policy = "fail" if args.fail_on_unknown_type else "quarantine"
        target = args.target or _store(args.target_jdbc, None, args.target_option)
        q = ingest.start_ingest(spark, _topic(args), target, args.checkpoint, policy=policy,
                                rows_per_file=args.rows_per_file, **_stream_options(args))
        q.awaitTermination()
    elif args.command == "reprocess":
        repairs.reprocess_rejects(spark, args.target).groupBy("reason", "target_table").count().show(50, truncate=False)
    elif args.command == "copy-tables":
        stats = warehouse.copy_tables(spark, _source(args),
                                      _store(args.target_jdbc, args.target_parquet, args.target_option),
                                      [t.strip() for t in args.tables.split(",") if t.strip()])
        stats.show(truncate=False)
    elif args.command == "report":
        fn = next((getattr(m, args.name) for m in REPORT_MODULES if hasattr(m, args.name)), None)
        if fn is None:
            raise SystemExit(f"unknown report {args.name!r}")
        df = fn(spark, LoadedTables(args.tables) if args.loaded else args.tables)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(50, truncate=False)
