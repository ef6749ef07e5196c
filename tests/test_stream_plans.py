"""The stream plans, run whole over a folder of tables, against plain Python over the same records."""

import collections

import pytest

from ledgerline.plans import loads, reports
from ledgerline.plans.registry import EVENT_TYPES, table_name
from ledgerline.sources import topic
from ledgerline.sources.topic import TopicRef, read_records_stream

from . import brute
from .conftest import tables

PATH = tables("odd")


@pytest.fixture(scope="module")
def recs():
    return brute.read_records(f"{PATH}/topic_records.parquet")


@pytest.fixture(scope="module")
def outcomes(recs):
    """(target table, reject reason) of every record."""
    found = []
    for r in recs:
        kind, _, reason = brute.classify(r["value"])
        found.append((None if reason else table_name(kind), reason))
    return found


@pytest.fixture(scope="module")
def kept(recs):
    """(route, value) of every record that the capture keeps."""
    routed = [(brute.header_route(r["headers"]), r["value"]) for r in recs if r["value"] is not None]
    return collections.Counter((route, value.decode("utf-8", "replace")) for route, value in routed if route != "dropped")


def _rows_per_table(outcomes):
    return collections.Counter(table or "rejects" for table, _ in outcomes)


def test_limits_that_a_source_cannot_keep_are_errors(spark):
    with pytest.raises(ValueError):
        read_records_stream(spark, TopicRef.files(PATH), max_records_per_trigger=10)
    with pytest.raises(ValueError):
        read_records_stream(spark, TopicRef.kafka("host:9092", "t"), max_files_per_trigger=1)


def test_exposure_history_follows_the_last_event_of_each_day(spark):
    # Contract rows made up for the test; the third row sends the first again.
    rows = spark.sql("""
        SELECT contract_no, src_dt, CAST(bal AS DECIMAL(18,2)) AS bal, CAST(0 AS DECIMAL(18,2)) AS dlay_bal, dlay_days, five_class,
               timestamp_seconds(at) AS timestamp, 0 AS partition, CAST(at AS BIGINT) AS offset
        FROM VALUES ('a', '20240101', 100, 0, 'x', 1), ('a', '2024-01-01', 90, 5, 'x', 2), ('a', '20240101', 100, 0, 'x', 3),
                    ('a', '20240301', 80, NULL, NULL, 4), ('a', '20240302', 85, 9, 'y', 5), ('a', 'soon', 1, 1, 'x', 6),
                    (NULL, '20240101', 1, 1, 'x', 7) AS t(contract_no, src_dt, bal, dlay_days, five_class, at)""")
    got = [(str(r.as_of), int(r.bal), r.dlay_days, r.five_class, r.bal_change and int(r.bal_change), r.dlay_days_change)
           for r in reports.exposure_history(rows).orderBy("as_of").collect()]
    assert got == [("2024-01-01", 90, 5, "x", None, None), ("2024-03-01", 80, None, None, -10, None),
                   ("2024-03-02", 85, 9, "y", 5, None)]


def test_exposure_history_has_one_row_per_contract_and_day(spark):
    rows = reports.contract_exposure_history(spark, PATH)
    loaded = loads.load_contract_details(spark, PATH).where("contract_no IS NOT NULL")
    assert rows.select("contract_no").distinct().count() <= loaded.select("contract_no").distinct().count()
    assert rows.count() == rows.select("contract_no", "as_of").distinct().count() > 0
