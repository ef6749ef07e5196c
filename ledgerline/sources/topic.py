"""Message topics.

A topic is read either from Kafka (``TopicRef.kafka``) or from a folder of
Parquet files holding records in Kafka's source schema (``TopicRef.files``),
which is how landed or exported topics are kept and how the jobs are tested
without a broker. Both give the same columns, so every operator runs
unchanged on either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.paths import child_names

#: Session setting: over how many partitions records are dealt before they are parsed.
PARSE_PARTITIONS = "spark.ledgerline.parsePartitions"
#: What one micro-batch reads at most if the caller sets no limit.
BATCH_RECORDS = 20_000_000
BATCH_BYTES = 16 << 30

# Kafka source schema, as Spark's Kafka connector returns it with headers.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType())]))),
])


@dataclass(frozen=True)
class TopicRef:
    """Where a topic lives.

    ``kind`` is ``"kafka"`` (``servers`` and ``topic`` required, ``options``
    passed through as ``kafka.*`` settings such as SASL authentication) or
    ``"files"`` (``path`` to Parquet files in :data:`RECORD_SCHEMA`).
    """

    kind: str
    path: str | None = None
    servers: str | None = None
    topic: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def files(path: str) -> "TopicRef":
        return TopicRef("files", path=path)

    @staticmethod
    def kafka(servers: str, topic: str, **options: str) -> "TopicRef":
        return TopicRef("kafka", servers=servers, topic=topic, options=dict(options))


def sasl_plain_options(username: str, password: str,
                       protocol: str = "SASL_PLAINTEXT") -> dict[str, str]:
    """Kafka client settings for a SASL/PLAIN-protected topic."""
    jaas = ("org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{username}" password="{password}";')
    return {"kafka.security.protocol": protocol, "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": jaas}


def read_records(spark: SparkSession, source: TopicRef) -> DataFrame:
    """All records of a topic as a bounded DataFrame (earliest to latest)."""
    if source.kind == "files":
        return spark.read.schema(RECORD_SCHEMA).parquet(source.path)
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", source.servers)
              .option("subscribe", source.topic)
              .option("startingOffsets", "earliest")
              .option("endingOffsets", "latest")
              .option("includeHeaders", "true"))
    for k, v in source.options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_records_stream(spark: SparkSession, source: TopicRef,
                        max_records_per_trigger: int | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream, from the earliest record, with headers.

    For Kafka, ``max_records_per_trigger`` caps the offsets read per
    micro-batch (default ``BATCH_RECORDS``). For record files,
    ``max_files_per_trigger`` caps the files (default: ``BATCH_BYTES`` of
    files, one file at least); land the topic with :func:`land_records` to
    bound the records per file. A limit that the source cannot keep is an error.
    """
    if source.kind == "files":
        if max_records_per_trigger:
            raise ValueError("record files are read whole; limit the files per micro-batch, "
                             "or land the topic in files of the wanted number of records")
        reader = spark.readStream.schema(RECORD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        else:
            reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
        return reader.parquet(_stream_path(spark, source.path))
    if max_files_per_trigger:
        raise ValueError("a Kafka topic has no files; limit the records per micro-batch")
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", source.servers)
              .option("subscribe", source.topic)
              .option("startingOffsets", "earliest")
              .option("includeHeaders", "true")
              .option("failOnDataLoss", "true")
              .option("maxOffsetsPerTrigger", str(max_records_per_trigger or BATCH_RECORDS)))
    for k, v in source.options.items():
        reader = reader.option(k, v)
    return reader.load()


def spread(records: DataFrame) -> DataFrame:
    """Deal records over as many partitions as the session's ``PARSE_PARTITIONS`` says.

    Without that setting they stay as scanned, and nothing is shuffled. Set it
    where a topic was landed as a few files of one row group each, which few
    tasks would parse; for Kafka, pass ``minPartitions`` in the topic's options.
    """
    partitions = records.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return records.repartition(int(partitions)) if partitions else records


def _stream_path(spark: SparkSession, path: str) -> str:
    """The file stream source wants a folder or a glob; a single file is given
    as a glob that matches exactly that file."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        stripped = path.rstrip("/")
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return path


def land_records(records: DataFrame, path: str, max_records_per_file: int) -> TopicRef:
    """Write records as Parquet files of at most ``max_records_per_file`` rows.

    A stream over the result with ``maxFilesPerTrigger=1`` then reads at most
    that many records per micro-batch, as ``maxOffsetsPerTrigger`` does for
    Kafka. Records keep their input order within each file; no shuffle.
    """
    (records.write.mode("errorifexists")
     .option("maxRecordsPerFile", str(max_records_per_file))
     .parquet(path))
    return TopicRef.files(path)


def _next_offset(spark: SparkSession, path: str) -> int:
    """The first offset above all that a file topic holds."""
    if not child_names(spark, path):
        return 0
    last = spark.read.schema(RECORD_SCHEMA).parquet(path).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def as_messages(values: DataFrame, topic: str, value: str = "value", first_offset: int = 0) -> DataFrame:
    """Shape text values as keyless, headerless topic records with offsets from ``first_offset`` on."""
    return values.select(
        F.lit(None).cast("binary").alias("key"),
        F.col(value).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + first_offset).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.lit(None).cast(RECORD_SCHEMA["headers"].dataType).alias("headers"))


def write_topic(values: DataFrame, target: TopicRef, value: str = "value",
                producer_options: dict[str, str] | None = None) -> None:
    """Publish each value as one message with no key and no headers.

    Kafka writes default to ``acks=all``; ``producer_options`` (``kafka.*``)
    can change batching and acknowledgement. For a file topic the records are
    appended as Parquet in the topic record schema, with offsets above those it
    holds; only one job may publish to it at a time.
    """
    if target.kind == "files":
        start = _next_offset(values.sparkSession, target.path)
        as_messages(values, target.topic or "replay", value, start).write.mode("append").parquet(target.path)
        return
    writer = (values.select(F.col(value).cast("string").alias("value"))
              .write.format("kafka")
              .option("kafka.bootstrap.servers", target.servers)
              .option("topic", target.topic)
              .option("kafka.acks", "all"))
    for k, v in {**target.options, **(producer_options or {})}.items():
        writer = writer.option(k, v)
    writer.save()
