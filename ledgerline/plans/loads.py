"""Loading the message topic: detail tables, rejects, routing and the checks
that account for every message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import text_date
from ledgerline.functions.json_values import coerce_field, message_text
from ledgerline.operators import envelopes
from ledgerline.operators.routing import route_by_header as add_route
from ledgerline.plans.inputs import classified, detail_rows, records
from ledgerline.plans.registry import EVENT_TYPES, schema


def load_contract_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan contracts (terms, rates, balances, arrears, risk class) -> dm_v_tr_contract_mx."""
    return detail_rows(spark, tables_dir, "contract")


def load_djk_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit-card transactions -> dm_v_tr_djk_mx."""
    return detail_rows(spark, tables_dir, "djk")


def load_dsf_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payer-to-payee transfers with bank codes -> dm_v_tr_dsf_mx."""
    return detail_rows(spark, tables_dir, "dsf")


def load_duebill_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan notes under a contract (balances, arrears, ten-tier class) -> dm_v_tr_duebill_mx."""
    return detail_rows(spark, tables_dir, "duebill")


def load_etc_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electronic road-toll charges -> dm_v_tr_etc_mx."""
    return detail_rows(spark, tables_dir, "etc")


def load_grwy_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online-banking activity -> dm_v_tr_grwy_mx."""
    return detail_rows(spark, tables_dir, "grwy")


def load_gzdf_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll payments -> dm_v_tr_gzdf_mx."""
    return detail_rows(spark, tables_dir, "gzdf")


def load_huanb_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan principal repayments -> dm_v_tr_huanb_mx."""
    return detail_rows(spark, tables_dir, "huanb")


def load_huanx_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan interest repayments -> dm_v_tr_huanx_mx."""
    return detail_rows(spark, tables_dir, "huanx")


def load_sa_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand-deposit account movements -> dm_v_tr_sa_mx."""
    return detail_rows(spark, tables_dir, "sa")


def load_sbyb_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Social and medical insurance payments -> dm_v_tr_sbyb_mx."""
    return detail_rows(spark, tables_dir, "sbyb")


def load_sdrq_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household utility bill payments -> dm_v_tr_sdrq_mx."""
    return detail_rows(spark, tables_dir, "sdrq")


def load_shop_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant orders (uid is the merchant's person in charge) -> dm_v_tr_shop_mx."""
    return detail_rows(spark, tables_dir, "shop")


def load_sjyh_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobile-banking activity -> dm_v_tr_sjyh_mx."""
    return detail_rows(spark, tables_dir, "sjyh")


def ingest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record: (partition, offset, target_table, reject_reason), as ingest decides."""
    return classified(spark, tables_dir).select("partition", "offset", "target_table",
                                                "reject_reason")


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be loaded: (partition, offset, value, reason)."""
    return envelopes.rejects(classified(spark, tables_dir), keep=("partition", "offset"))


def extract_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed envelopes of any type: (partition, offset, event_type, event_body)."""
    return envelopes.extract_envelopes(records(spark, tables_dir))


def route_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture route of every record: (partition, offset, route)."""
    return add_route(records(spark, tables_dir)).select("partition", "offset", "route")


def header_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per capture route (normal, special, dropped)."""
    return (add_route(records(spark, tables_dir).select("headers"))
            .groupBy("route").agg(F.count(F.lit(1)).alias("records")))


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per detail table and rejects per reason; they add up to the input count."""
    c = classified(spark, tables_dir)
    target = F.coalesce(F.col("target_table"), F.concat(F.lit("reject:"), F.col("reject_reason")))
    return c.groupBy(target.alias("target")).agg(F.count(F.lit(1)).alias("rows"))


def conversion_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present body values that do not convert to their column type, per table and column."""
    return envelopes.conversion_failures(classified(spark, tables_dir))


def message_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body fields that loaded messages carry and columns that detail tables have, per event type.

    For each, whether it is ``stored``, how many messages carry it, and how many of these
    hold a JSON null, a string, a number or anything else. It shows fields that no table
    keeps and columns that no message fills.
    """
    body = F.try_variant_get("event_body", "$", "map<string,variant>")
    found = (envelopes.loaded(classified(spark, tables_dir))
             .select("event_type", F.explode(F.map_entries(body)).alias("entry"))
             .select("event_type", F.col("entry.key").alias("field"), F.schema_of_variant("entry.value").alias("kind")))
    number = F.col("kind").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    counts = found.groupBy("event_type", "field").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("kind") == "VOID").alias("nulls"),
        F.count_if(F.col("kind") == "STRING").alias("strings"), F.count_if(number).alias("numbers"))
    columns = spark.createDataFrame([(t, c, True) for t in EVENT_TYPES for c in schema(t).fieldNames()],
                                    "event_type string, field string, stored boolean")
    return (counts.join(columns, ["event_type", "field"], "full_outer")
            .fillna(False, ["stored"]).fillna(0, ["messages", "nulls", "strings", "numbers"])
            .select("event_type", "field", "stored", "messages", "nulls", "strings", "numbers",
                    (F.col("messages") - F.col("nulls") - F.col("strings") - F.col("numbers")).alias("others")))


def message_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed envelopes per raw type text, marking the known types."""
    c = classified(spark, tables_dir)
    ok = F.col("reject_reason").isNull() | (F.col("reject_reason") == F.lit("unknown_type"))
    return (c.where(ok).groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("messages"))
            .withColumn("known", F.col("event_type").isin(*EVENT_TYPES)))


def daily_event_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per arrival day (UTC) and outcome: the event type, or 'rejected'."""
    c = classified(spark, tables_dir)
    outcome = F.when(F.col("reject_reason").isNull(), F.col("event_type")).otherwise(F.lit("rejected"))
    return (c.groupBy(F.to_date("timestamp").alias("arrival_day"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("messages")))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message values delivered more than once, with copies and distinct offsets.

    Values are counted by their SHA-256 digest; only the texts of repeated ones are fetched.
    """
    r = records(spark, tables_dir).select(message_text("value").alias("value"), "partition", "offset")
    r = r.where(F.length("value") > 0).withColumn("digest", F.unhex(F.sha2("value", 256)))
    per_offset = r.groupBy("digest", "partition", "offset").agg(F.count(F.lit(1)).alias("c"))
    repeated = (per_offset.groupBy("digest")
                .agg(F.sum("c").alias("copies"), F.count(F.lit(1)).alias("distinct_offsets"))
                .where(F.col("copies") >= 2))
    texts = (r.select("digest", "value").join(repeated.select("digest"), "digest", "left_semi")
             .groupBy("digest").agg(F.any_value("value").alias("value")))
    return texts.join(repeated, "digest").select("value", "copies", "distinct_offsets")


def dedup_redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per (topic, partition, offset); re-reads of the same offset collapse."""
    return records(spark, tables_dir).dropDuplicates(["topic", "partition", "offset"])


# Types whose layout has a transaction date.
DATED_TYPES = tuple(t for t in EVENT_TYPES if t not in ("contract", "duebill"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded events that reached the topic one day or more after their transaction date."""
    c = classified(spark, tables_dir)
    rows = c.where(F.col("reject_reason").isNull() & F.col("event_type").isin(*DATED_TYPES))
    tran_date = text_date(coerce_field(F.col("event_body"), "tran_date", T.StringType()))
    out = rows.select("partition", "offset", "event_type", tran_date.alias("tran_date"),
                      F.to_date("timestamp").alias("arrival_date"))
    out = out.withColumn("days_late", F.datediff("arrival_date", "tran_date"))
    return out.where(F.col("days_late") >= 1)


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# record-level queries that need no JSON parsing; the test suite compares
# each query with it.

_LAST_GROUP_HEADER = "list_filter(headers, lambda h: h.key = 'groupNo')[-1]"

HEADER_ROUTES_SQL = f"""
SELECT partition, "offset",
       CASE WHEN g IS NULL THEN 'normal'
            WHEN g.value = '15'::BLOB THEN 'special'
            ELSE 'dropped' END AS route
FROM (SELECT partition, "offset", {_LAST_GROUP_HEADER} AS g FROM topic_records) AS t
"""

ROUTE_COUNTS_SQL = f"""
SELECT route, count(*) AS records FROM ({HEADER_ROUTES_SQL}) AS routed GROUP BY route
"""

DISTINCT_RECORDS_SQL = 'SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records'

REPEATED_VALUES_SQL = """
SELECT decode(value) AS value, count(*) AS copies,
       count(DISTINCT (partition, "offset")) AS distinct_offsets
FROM topic_records
WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY decode(value)
HAVING count(*) >= 2
"""
