"""Reports over the loaded detail tables: cards, deposits, loans, payroll,
tolls, e-banking, insurance, utilities, merchants and transfers.

Each report takes the detail rows exactly as the ingest job loads them
(repeated and re-sent messages each count) and aggregates with partial
aggregation in every task before the shuffle, so a hot customer or a
popular code collapses to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import event_time, text_date
from ledgerline.operators.envelopes import loaded
from ledgerline.operators.graphs import connected_components, with_component_sizes
from ledgerline.operators.sessions import sessionize
from ledgerline.plans.inputs import detail_rows, records, typed_rows
from ledgerline.plans.registry import EVENT_TYPES



def _rows():
    """COUNT(*) of a group."""
    return F.count(F.lit(1))


def _distinct(col: str):
    return F.count_distinct(F.col(col))


# ---- credit cards -------------------------------------------------------

def card_totals(djk: DataFrame) -> DataFrame:
    """(tran_type, n, total_amt) over credit-card rows; works on streams too."""
    return djk.groupBy("tran_type").agg(_rows().alias("n"), F.sum("tran_amt").alias("total_amt"))


def card_totals_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total credit-card amount and count per transaction type, amounts as stored."""
    return card_totals(detail_rows(spark, tables_dir, "djk"))


def card_totals_by_merchant_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit-card spending per merchant type with count and distinct customers."""
    djk = detail_rows(spark, tables_dir, "djk")
    return djk.groupBy("mer_type").agg(_rows().alias("n"), F.sum("tran_amt").alias("total_amt"),
                                       _distinct("uid").alias("customers"))


def card_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit-card count and amount per transaction day (unreadable dates: NULL day)."""
    djk = detail_rows(spark, tables_dir, "djk")
    return djk.groupBy(text_date(F.col("tran_date")).alias("tran_day")) \
        .agg(_rows().alias("n"), F.sum("tran_amt").alias("total_amt"))


def card_reversal_netting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit-card amounts per transaction type, net of credits and of entries taken back.

    A reversal (``rev_ind`` 1) counts on the side opposite to the sign it shows. Rows
    with an unknown sign or flag, or without an amount, are only counted.
    """
    side = F.when(F.col("tran_amt").isNotNull(), F.concat("tran_amt_sign", "rev_ind"))
    rows = detail_rows(spark, tables_dir, "djk").select("tran_type", "tran_amt", side.alias("side"))
    known = F.coalesce(F.col("side").isin("D0", "D1", "C0", "C1"), F.lit(False))

    def amount(*sides: str) -> Column:
        total = F.sum(F.when(F.col("side").isin(*sides), F.col("tran_amt")))
        return F.coalesce(total, F.lit(0)).cast("decimal(28,2)")

    totals = rows.groupBy("tran_type").agg(
        _rows().alias("n"), F.count_if(F.col("side").isin("D1", "C1")).alias("reversals"), F.count_if(~known).alias("unresolved"),
        amount("D0", "C1").alias("debit_amt"), amount("C0", "D1").alias("credit_amt"))
    return totals.withColumn("net_amt", (F.col("debit_amt") - F.col("credit_amt")).cast("decimal(29,2)"))


def top_card_spenders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest credit-card totals, ties by uid."""
    djk = detail_rows(spark, tables_dir, "djk").where(F.col("uid").isNotNull()
                                                     & F.col("tran_amt").isNotNull())
    totals = djk.groupBy("uid").agg(F.sum("tran_amt").alias("total_amt"))
    top = totals.orderBy(F.col("total_amt").desc(), F.col("uid").asc()).limit(k)
    w = Window.orderBy(F.col("total_amt").desc(), F.col("uid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "uid", "total_amt")


def approx_distinct_card_customers(spark: SparkSession, tables_dir: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Estimated distinct card customers per transaction type (HyperLogLog++), exact row count."""
    djk = detail_rows(spark, tables_dir, "djk")
    return djk.groupBy("tran_type").agg(
        F.approx_count_distinct("uid", rsd).cast("bigint").alias("customers_est"), _rows().alias("n"))


def approx_card_amount_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of card amounts per type (rank error 1/accuracy)."""
    djk = detail_rows(spark, tables_dir, "djk").where(F.col("tran_amt").isNotNull())
    q = F.percentile_approx(F.col("tran_amt").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return djk.groupBy("tran_type").agg(q.alias("q")).select(
        "tran_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


# ---- demand deposits ----------------------------------------------------

def deposit_daily_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand-deposit credits, debits and net per transaction day."""
    sa = detail_rows(spark, tables_dir, "sa")
    agg = sa.groupBy(text_date(F.col("tran_date")).alias("tran_day")).agg(
        _rows().alias("n"), F.sum("cr_amt").alias("credit"), F.sum("dr_amt").alias("debit"))
    zero = F.lit(0).cast("decimal(28,2)")
    net = (F.coalesce("credit", zero) - F.coalesce("debit", zero)).cast("decimal(29,2)")
    return agg.withColumn("net", net)


def latest_account_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's balance after its latest movement.

    Movements order by transaction date (unreadable first), time text and
    detail number, NULLs first; full ties take the greatest balance. The
    latest is a max over a struct, reduced in each task before the shuffle.
    """
    sa = detail_rows(spark, tables_dir, "sa").where(F.col("acct_no").isNotNull())
    key = F.struct(text_date(F.col("tran_date")).alias("d"), F.col("tran_time").alias("t"),
                   F.col("det_n").alias("n"), F.col("bal").alias("bal"))
    return sa.groupBy("acct_no").agg(F.max(key).alias("m")).select(
        "acct_no", F.col("m.bal").alias("bal"), F.col("m.d").alias("tran_date"),
        F.col("m.t").alias("tran_time"))


# ---- loans ----------------------------------------------------------------

def loan_class_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan contracts and balances per five-tier risk class."""
    c = detail_rows(spark, tables_dir, "contract")
    return c.groupBy("five_class").agg(
        _rows().alias("n"), _distinct("contract_no").alias("contracts"),
        F.sum("bal").alias("total_bal"), F.count_if(F.col("dlay_days") > 0).alias("overdue"))


def duebill_overdue_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan notes and overdue amounts per ten-tier risk class."""
    d = detail_rows(spark, tables_dir, "duebill")
    return d.groupBy("ten_class").agg(
        _rows().alias("n"), F.count_if(F.col("dlay_days") > 0).alias("overdue_n"),
        F.sum("dlay_amt").alias("dlay_amt"), F.sum("bal").alias("bal"),
        F.max("dlay_days").alias("max_dlay_days"))


# Arrears buckets by days overdue: (label, lowest day, highest day); NULL days are 'unknown'.
ARREARS_BUCKETS = (("current", None, 0), ("1-30", 1, 30), ("31-90", 31, 90),
                   ("91-180", 91, 180), ("180+", 181, None))


def arrears_bucket(days: Column) -> Column:
    """Bucket label of a days-overdue column."""
    out = F.when(days.isNull(), F.lit("unknown"))
    for label, low, high in ARREARS_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (days >= low)
        if high is not None:
            cond = cond & (days <= high)
        out = out.when(cond, F.lit(label))
    return out


def loan_arrears_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan notes per ten-tier class and arrears bucket: notes, balance and overdue amount."""
    d = detail_rows(spark, tables_dir, "duebill")
    return d.groupBy("ten_class", arrears_bucket(F.col("dlay_days")).alias("bucket")).agg(
        _rows().alias("notes"), F.sum("bal").alias("bal"), F.sum("dlay_amt").alias("dlay_amt"))


def _loan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract and duebill rows: (kind, uid, contract_no, receipt_no, bal, dlay_days)."""
    return typed_rows(spark, tables_dir, ("contract", "duebill"),
                      ["uid", "contract_no", "receipt_no", "bal", "dlay_days"]) \
        .withColumnRenamed("event_type", "kind")


def loan_exposure_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: contracts, loan notes, balances of each and the worst arrears."""
    rows = _loan_rows(spark, tables_dir).where(F.col("uid").isNotNull())
    is_c = F.col("kind") == F.lit("contract")
    is_d = F.col("kind") == F.lit("duebill")
    return rows.groupBy("uid").agg(
        F.count_distinct(F.when(is_c, F.col("contract_no"))).alias("contracts"),
        F.count_distinct(F.when(is_d, F.col("receipt_no"))).alias("duebills"),
        F.sum(F.when(is_c, F.col("bal"))).alias("contract_bal"),
        F.sum(F.when(is_d, F.col("bal"))).alias("duebill_bal"),
        F.max("dlay_days").alias("max_dlay_days"))


def exposure_history(contracts: DataFrame) -> DataFrame:
    """Balance and arrears of each contract at the end of every day it reported, and their change.

    ``contracts`` are contract detail rows with their record's ``timestamp``,
    ``partition`` and ``offset``, which order them. Equal detail rows count once,
    at their first record, so that a message sent again changes nothing. A
    change is NULL on the first day and where either value is NULL.
    """
    order = ["timestamp", "partition", "offset"]
    state = ["bal", "dlay_bal", "dlay_days", "five_class"]
    dated = contracts.withColumn("as_of", text_date(F.col("src_dt"))).where(
        F.col("contract_no").isNotNull() & F.col("as_of").isNotNull())
    events = dated.groupBy(*[c for c in dated.columns if c not in order]).agg(F.min(F.struct(*order)).alias("at"))
    days = (events.groupBy("contract_no", "as_of").agg(F.max_by(F.struct(*state), "at").alias("last"))
            .select("contract_no", "as_of", "last.*"))
    before = Window.partitionBy("contract_no").orderBy("as_of")
    days_late = F.col("dlay_days").cast("bigint")
    return days.select("*", (F.col("bal") - F.lag("bal").over(before)).alias("bal_change"),
                       (days_late - F.lag(days_late).over(before)).alias("dlay_days_change"))


def contract_exposure_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan contract's balance and arrears over time, to see it deteriorate or recover."""
    return exposure_history(detail_rows(spark, tables_dir, "contract", keep=("timestamp", "partition", "offset")))


def class_migration(history: DataFrame, first: str, last: str) -> DataFrame:
    """Loan contracts per month, class at the end of the month before and class at the month's end.

    ``history`` has the rows of ``exposure_history``; a state holds until the contract's
    next one. ``share`` is the part of the contracts that began the month in the same class.
    """
    begin, end = F.add_months(F.lit(f"{first}-01").cast("date"), -1), F.lit(f"{last}-01").cast("date")
    by_time = Window.partitionBy("contract_no").orderBy("as_of")
    since = F.greatest(F.trunc("as_of", "month"), begin)
    until = F.least(F.add_months(F.trunc(F.lead("as_of").over(by_time), "month"), -1), end)
    held = (history.select("contract_no", "five_class", F.coalesce("bal", F.lit(0)).alias("bal"), since.alias("since"), until.alias("until"))
            .where("since <= until")
            .withColumn("month", F.explode(F.sequence("since", "until", F.expr("interval 1 month")))))
    by_month = Window.partitionBy("contract_no").orderBy("month")
    moved = held.select(F.date_format("month", "yyyy-MM").alias("month"), F.lag(F.struct("five_class", "bal")).over(by_month).alias("before"),
                        "five_class", "bal").where("before is not null")
    counts = moved.groupBy("month", F.col("before.five_class").alias("from_class"), F.col("five_class").alias("to_class")).agg(
        _rows().alias("contracts"), F.sum("before.bal").cast("decimal(28,2)").alias("opening_bal"),
        F.sum("bal").cast("decimal(28,2)").alias("closing_bal"))
    began = F.sum("contracts").over(Window.partitionBy("month", "from_class"))
    return counts.withColumn("share", F.col("contracts") / began)


def loan_class_migration(spark: SparkSession, tables_dir: str, first: str = "2024-02", last: str = "2024-06") -> DataFrame:
    """How loan contracts move between the five risk classes, month by month."""
    return class_migration(contract_exposure_history(spark, tables_dir), first, last)


def duebills_without_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan notes whose contract number matches no loan contract event.

    One pass over the topic counts notes and contracts for each number together.
    """
    is_note = F.col("kind") == F.lit("duebill")
    return (_loan_rows(spark, tables_dir).where(F.col("contract_no").isNotNull())
            .groupBy("contract_no")
            .agg(F.count_if(is_note).alias("duebills"), F.count_distinct(F.when(is_note, F.col("uid"))).alias("uids"),
                 F.count_if(~is_note).alias("contracts"))
            .where("duebills > 0 AND contracts = 0").drop("contracts"))


def repayments_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan principal (huanb) and interest (huanx) repaid per account."""
    rows = typed_rows(spark, tables_dir, ("huanb", "huanx"), ["acct_no", "tran_amt"]) \
        .where(F.col("acct_no").isNotNull())
    zero = F.lit(0).cast("decimal(28,2)")
    return rows.groupBy("acct_no").agg(
        F.coalesce(F.sum(F.when(F.col("event_type") == "huanb", F.col("tran_amt"))), zero)
        .alias("principal"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "huanx", F.col("tran_amt"))), zero)
        .alias("interest"),
        _rows().alias("repayments"))


# ---- payroll, tolls, insurance, utilities, merchants, transfers ----------

def payroll_by_employer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll per employer account: payments, distinct employees and total."""
    g = detail_rows(spark, tables_dir, "gzdf")
    return g.groupBy("ent_acct").agg(_rows().alias("payments"), _distinct("uid").alias("employees"),
                                     F.sum("tran_amt").alias("total_amt"))


def payroll_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll payments and amount per calendar month ('yyyy-MM')."""
    g = detail_rows(spark, tables_dir, "gzdf")
    month = F.date_format(text_date(F.col("tran_date")), "yyyy-MM")
    return g.groupBy(month.alias("month")).agg(_rows().alias("payments"),
                                               F.sum("tran_amt").alias("total_amt"))


def toll_totals_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road-toll charges, amounts paid and discounts per toll station."""
    e = detail_rows(spark, tables_dir, "etc")
    return e.groupBy("tran_place").agg(_rows().alias("n"), F.sum("tran_amt_fen").alias("charged"),
                                       F.sum("real_amt").alias("paid"),
                                       F.sum("conces_amt").alias("discount"))


def ebank_status_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online (grwy) and mobile (sjyh) banking per source, channel and status."""
    rows = typed_rows(spark, tables_dir, ("grwy", "sjyh"), ["mch_channel", "tran_sts", "tran_amt"]) \
        .withColumnRenamed("event_type", "source")
    failed = F.col("tran_sts").isNotNull() & (F.col("tran_sts") != F.lit("0"))
    return rows.groupBy("source", "mch_channel", "tran_sts").agg(
        _rows().alias("n"), F.sum("tran_amt").alias("total_amt"), F.count_if(failed).alias("failed"))


def insurance_payments_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Social and medical insurance payments per transaction type."""
    s = detail_rows(spark, tables_dir, "sbyb")
    return s.groupBy("tran_type").agg(_rows().alias("n"), F.sum("tran_amt_fen").alias("total"),
                                      _distinct("uid").alias("customers"))


def utility_bills_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household bill payments per type and status."""
    s = detail_rows(spark, tables_dir, "sdrq")
    return s.groupBy("tran_type", "tran_sts").agg(_rows().alias("n"), F.sum("tran_amt_fen").alias("total"),
                                                  _distinct("hosehld_no").alias("households"))


def shop_sales_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant orders, distinct orders, amounts and refunds per shop."""
    s = detail_rows(spark, tables_dir, "shop")
    return s.groupBy("shop_code").agg(
        _rows().alias("orders"), _distinct("order_code").alias("distinct_orders"),
        F.sum("tran_amt").alias("total_amt"),
        F.count_if(F.col("current_status") == F.lit("REFUND")).alias("refunds"))


def transfers_by_payee_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payer-to-payee transfers per receiving bank."""
    d = detail_rows(spark, tables_dir, "dsf")
    return d.groupBy("payee_open_bank").agg(_rows().alias("n"), F.sum("tran_amt").alias("total_amt"),
                                            _distinct("payer_acct_no").alias("payers"))


# ---- customers ------------------------------------------------------------

def customer_event_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, loaded events of each of the fourteen types and their total."""
    rows = typed_rows(spark, tables_dir, EVENT_TYPES, ["uid"]).where(F.col("uid").isNotNull())
    counts = [F.count_if(F.col("event_type") == F.lit(t)).alias(f"n_{t}") for t in EVENT_TYPES]
    return rows.groupBy("uid").agg(*counts, _rows().alias("total"))


def ebank_sessions(spark: SparkSession, tables_dir: str, idle_minutes: int = 30) -> DataFrame:
    """Online and mobile banking activity per customer grouped into sessions."""
    rows = typed_rows(spark, tables_dir, ("grwy", "sjyh"), ["uid", "tran_date", "tran_time"])
    rows = rows.select("uid", event_time(F.col("tran_date"), F.col("tran_time")).alias("ts")) \
        .where(F.col("uid").isNotNull() & F.col("ts").isNotNull())
    return sessionize(rows, "uid", "ts", gap_seconds=idle_minutes * 60)


def heavy_hitter_customers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Customers (record keys) holding at least ``share`` of all keyed records.

    Counts are exact: a partial count per task, then one row per key after
    the shuffle, however hot the key. The total is a single scalar.
    """
    keyed = records(spark, tables_dir).select(F.col("key").cast("string").alias("key_uid")) \
        .where(F.col("key_uid").isNotNull())
    total = keyed.count()
    counts = keyed.groupBy("key_uid").agg(_rows().alias("records"))
    return (counts.where(F.col("records") >= F.lit(share * total))
            .withColumn("share", F.col("records") / F.lit(float(total))))


def transfer_account_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the transfer network (dsf payer-payee, sa account-counterparty)."""
    rows = typed_rows(spark, tables_dir, ("dsf", "sa"),
                      ["payer_acct_no", "payee_acct_no", "acct_no", "oppo_acct_no"])
    is_dsf = F.col("event_type") == F.lit("dsf")
    src = F.when(is_dsf, F.col("payer_acct_no")).otherwise(F.col("acct_no"))
    dst = F.when(is_dsf, F.col("payee_acct_no")).otherwise(F.col("oppo_acct_no"))
    edges = rows.select(src.alias("src"), dst.alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull())
    comps = with_component_sizes(connected_components(edges))
    return comps.select(F.col("vertex").alias("acct_no"), "component", "size")


# Reference SQL (DuckDB dialect) for the key-share report: exact counts of
# keyed records, reporting keys with at least 1% of them.
HEAVY_HITTERS_SQL = """
WITH keyed AS (SELECT decode(key) AS key_uid FROM topic_records WHERE key IS NOT NULL),
     total AS (SELECT count(*) AS n FROM keyed)
SELECT key_uid, count(*) AS records, count(*) / any_value(total.n) AS share
FROM keyed, total
GROUP BY key_uid
HAVING count(*) >= 0.01 * any_value(total.n)
"""
