"""Small operators and source settings."""

from pyspark.sql import functions as F

from ledgerline.functions.dates import event_time, text_date
from ledgerline.functions.json_values import empty_to_null
from ledgerline.operators.envelopes import drop_blank_messages
from ledgerline.sources.topic import TopicRef, sasl_plain_options


def test_drop_blank_messages(spark):
    df = spark.createDataFrame([(None,), (b"",), (b" ",), (b"{}",)], "value binary")
    assert [bytes(r.value) for r in drop_blank_messages(df).collect()] == [b" ", b"{}"]


def test_empty_to_null(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("x",)], "s string")
    assert [r.v for r in df.select(empty_to_null(F.col("s")).alias("v")).collect()] == [None, " ", None, "x"]


def test_text_dates_and_times(spark):
    rows = [("20240105", "042010"), ("2024-01-05", "235959"), ("20240230", "000000"),
            ("2024/01/05", "000000"), ("20240105", "246000"), (None, "000000")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = df.select(text_date(F.col("d")).alias("day"),
                    event_time(F.col("d"), F.col("t")).alias("ts")).collect()
    import datetime as dt
    assert [r.day for r in got] == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None,
                                    dt.date(2024, 1, 5), None]
    assert got[0].ts == dt.datetime(2024, 1, 5, 4, 20, 10)
    assert got[1].ts == dt.datetime(2024, 1, 5, 23, 59, 59)
    assert all(r.ts is None for r in got[2:])


def test_topic_refs_and_sasl_options():
    # Broker names and credentials below are made up for the test.
    ref = TopicRef.kafka("b1:9092,b2:9092", "transaction", **sasl_plain_options("user", "pw"))
    assert ref.kind == "kafka" and ref.topic == "transaction"
    assert ref.options["kafka.sasl.mechanism"] == "PLAIN"
    assert ref.options["kafka.security.protocol"] == "SASL_PLAINTEXT"
    assert 'username="user"' in ref.options["kafka.sasl.jaas.config"]
    assert TopicRef.files("/x").path == "/x"
