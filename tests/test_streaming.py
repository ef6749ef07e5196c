"""Capture, replay and ingest streams: equality with batch results, restarts
from checkpoints, retried batches and rate limits."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import loads
from ledgerline.plans.inputs import records, topic_ref
from ledgerline.plans.registry import EVENT_TYPES, table_name
from ledgerline.sources.archive import read_lines
from ledgerline.sources.topic import TopicRef, write_topic
from ledgerline.streaming import capture

from . import brute
from .conftest import tables

PATH = tables("odd")


@pytest.fixture(scope="module")
def recs():
    return brute.read_records(f"{PATH}/topic_records.parquet")


def _lines(values):
    out = collections.Counter()
    for v in values:
        for line in v.split("\n"):
            out[line] += 1
    return out


def test_capture_archive_and_replay(spark, scratch, recs):
    archive = os.path.join(scratch, "archive")
    capture.capture_topic(spark, topic_ref(PATH), archive, os.path.join(scratch, "ckpt"))
    kept = collections.defaultdict(list)
    for r in recs:
        if r["value"] is not None:
            route = brute.header_route(r["headers"])
            if route != "dropped":
                kept[route].append(r["value"].decode("utf-8"))
    for route in ("normal", "special"):
        got = collections.Counter(r.value for r in read_lines(spark, archive, route).collect())
        assert got == _lines(kept[route]), route
    counts = {r.route: r.records for r in capture.archived_counts(spark, archive).collect()}
    assert counts == {k: len(v) for k, v in kept.items()}
    target = TopicRef.files(os.path.join(scratch, "replayed"))
    capture.replay_archive(spark, archive, target)
    published = spark.read.parquet(target.path)
    assert published.where(F.col("key").isNotNull() | F.col("headers").isNotNull()).count() == 0
    got = collections.Counter(r.v for r in published.select(F.col("value").cast("string").alias("v")).collect())
    assert got == _lines(kept["normal"])


LOADED_TABLE_REPORTS = ["card_totals_by_type", "latest_account_balance", "loan_exposure_per_customer",
                        "duebills_without_contract", "repayments_per_account", "ebank_status_by_channel",
                        "customer_event_profile", "ebank_sessions", "transfer_account_components",
                        "toll_totals_by_place"]


def test_publishing_twice_keeps_offsets_apart(spark, scratch):
    topic = TopicRef.files(os.path.join(scratch, "topic"))
    for values in (["a", "b"], ["c", "d"]):
        write_topic(spark.createDataFrame([(v,) for v in values], "value string"), topic)
    rows = spark.read.parquet(topic.path).dropDuplicates(["topic", "partition", "offset"])
    assert sorted(bytes(r.value).decode() for r in rows.collect()) == ["a", "b", "c", "d"]
