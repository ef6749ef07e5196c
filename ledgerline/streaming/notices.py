"""Text-message notices of credit-card transactions, put on an outgoing topic.

A transaction is told once, however often and however late its message is sent again:
the checkpoint remembers a digest of every transaction. That memory grows with the number
of transactions, so use a state store on disk (RocksDB) for a long-running stream. A
file topic gets a folder per micro-batch, which a repeated batch replaces; Kafka may get
the notices of a repeated batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.phones import PHONE_KINDS
from ledgerline.operators.envelopes import classify_messages, project_event
from ledgerline.session import configure
from ledgerline.sources.paths import exists
from ledgerline.sources.topic import TopicRef, as_messages, read_records_stream, write_topic

NOTICE = "uid string, phone string, tran_type string, tran_amt decimal(18,2), tran_date string, tran_time string, text string"


def mobile_numbers(contacts: DataFrame) -> DataFrame:
    """(uid, phone): each customer's mobile number of the latest extract, the smallest if there are several."""
    mobile = contacts.where(F.col("uid").isNotNull() & F.col("con_type").isin(*PHONE_KINDS) & F.col("contact").rlike(r"\A1[3-9][0-9]{9}\z"))
    by_date = mobile.groupBy("uid", "etl_dt").agg(F.min("contact").alias("phone"))
    return by_date.groupBy("uid").agg(F.max(F.struct("etl_dt", "phone"))["phone"].alias("phone"))


def notices(transactions: DataFrame, phones: DataFrame) -> DataFrame:
    """(value) of one notice per distinct card transaction whose customer has a mobile number, as JSON text."""
    every = F.to_json(F.struct(*transactions.columns), {"ignoreNullFields": "false"})
    told = transactions.where(F.col("uid").isNotNull()).withColumn("digest", F.sha2(every, 256)).dropDuplicates(["digest"])
    text = F.format_string("Card transaction of %s on %s.", F.coalesce(F.col("tran_amt").cast("string"), F.lit("an unknown amount")),
                           F.coalesce("tran_date", F.lit("an unknown day")))
    fields = ["uid", "phone", "tran_type", "tran_amt", "tran_date", "tran_time", text.alias("text")]
    return told.join(phones, "uid").select(F.to_json(F.struct(*fields)).alias("value"))


def start_notices(spark: SparkSession, source: TopicRef, contacts: DataFrame, target: TopicRef, checkpoint: str,
                  processing_time: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from the message topic to the outgoing one."""
    configure(spark)
    stream = read_records_stream(spark, source, max_files_per_trigger=max_files_per_trigger).select("value")
    found = notices(project_event(classify_messages(stream), "djk"), mobile_numbers(contacts))

    def publish(batch: DataFrame, number: int) -> None:
        if target.kind == "files":
            messages = as_messages(batch, target.topic or "notices", first_offset=number << 33)
            messages.write.mode("overwrite").parquet(f"{target.path.rstrip('/')}/batch_id={number}")
        else:
            write_topic(batch, target)

    writer = found.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def read_notices(spark: SparkSession, path: str) -> DataFrame:
    """The notices of a file topic, field by field."""
    if not exists(spark, path):
        return spark.createDataFrame([], NOTICE)
    values = spark.read.schema("value binary").parquet(path)
    return values.select(F.from_json(F.col("value").cast("string"), NOTICE).alias("notice")).select("notice.*")
