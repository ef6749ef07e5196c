"""Transactions and accounts that someone should look at: possible fraud and money laundering."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import event_time
from ledgerline.operators.intervals import passed_on, trailing_totals
from ledgerline.plans.inputs import detail_rows


def _timed(rows: DataFrame) -> DataFrame:
    """Distinct rows with ``tran_ts`` and, in seconds, ``tran_second``; those without a readable time are left out."""
    timed = rows.distinct().withColumn("tran_ts", event_time(F.col("tran_date"), F.col("tran_time")))
    return timed.where(F.col("tran_ts").isNotNull()).withColumn("tran_second", F.unix_timestamp("tran_ts"))


def unusual_card_transactions(spark: SparkSession, tables_dir: str, days: int = 90, least: int = 5, times: int = 5) -> DataFrame:
    """Credit-card transactions of more than ``times`` the customer's mean over the ``days`` before.

    Customers with fewer than ``least`` transactions in that time are not judged. A
    message that was sent again counts once.
    """
    djk = detail_rows(spark, tables_dir, "djk").where("uid is not null and tran_amt is not null")
    spent = _timed(djk).select("uid", "card_no", "tran_type", "tran_amt", "tran_ts", "tran_second")
    usual = trailing_totals(spent, "uid", "tran_second", "tran_amt", days * 86_400).where(F.col("earlier") >= least)
    above = F.col("tran_amt") * F.col("earlier").cast("decimal(15,0)") > F.col("earlier_amount") * times
    return (spent.join(usual, ["uid", "tran_second"]).where(above)
            .select("uid", "card_no", "tran_type", "tran_amt", "tran_ts", "earlier",
                    (F.col("earlier_amount").cast("double") / F.col("earlier")).alias("usual_amt")))


def pass_through_accounts(spark: SparkSession, tables_dir: str, hours: int = 72, share: Decimal = Decimal("0.9")) -> DataFrame:
    """Deposit accounts that pay out ``share`` or more of a credit, and not more than it, within ``hours``.

    One row per account with such a credit: number and sum of all its credits, and of
    those passed on. A message that was sent again counts once.
    """
    moved = _timed(detail_rows(spark, tables_dir, "sa").where("acct_no is not null"))
    credits = moved.where("cr_amt > 0").select("acct_no", "tran_second", F.col("cr_amt").alias("amount"))
    debits = moved.where("dr_amt > 0").select("acct_no", "tran_second", F.col("dr_amt").alias("amount"))
    found = passed_on(credits, debits, "acct_no", "tran_second", "amount", hours * 3600, share)
    amount = F.col("amount").cast("decimal(28,2)") * F.col("n").cast("decimal(9,0)")
    return (found.groupBy("acct_no")
            .agg(F.sum("n").alias("credits"), F.sum(amount).cast("decimal(28,2)").alias("credit_amt"),
                 F.sum(F.when(F.col("passed"), F.col("n"))).alias("passed"),
                 F.sum(F.when(F.col("passed"), amount)).cast("decimal(28,2)").alias("passed_amt"))
            .where("passed > 0"))
