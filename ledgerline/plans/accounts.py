"""Demand-deposit accounts over time: monthly statements and average balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import text_date
from ledgerline.plans.inputs import detail_rows


def _movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct account movements with a readable ``day``."""
    rows = detail_rows(spark, tables_dir, "sa").where("acct_no is not null").distinct()
    return rows.withColumn("day", text_date(F.col("tran_date"))).where("day is not null")


def _last_balance(*first: str) -> Column:
    """Balance after the last movement: by time text and detail number, NULLs first; a tie takes the greatest balance."""
    return F.max(F.struct(*first, "tran_time", "det_n", "bal"))["bal"]


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statement per account: opening and closing balance, credits, debits and what they leave unexplained.

    A month opens with the closing balance of the account's previous statement, however
    long ago. A ``difference`` other than zero points to movements that never arrived.
    """
    zero = F.lit(0).cast("decimal(28,2)")
    months = (_movements(spark, tables_dir).groupBy("acct_no", F.date_format("day", "yyyy-MM").alias("month"))
              .agg(_last_balance("day").alias("closing_bal"), F.count(F.lit(1)).alias("movements"),
                   F.coalesce(F.sum("cr_amt"), zero).cast("decimal(28,2)").alias("credits"),
                   F.coalesce(F.sum("dr_amt"), zero).cast("decimal(28,2)").alias("debits")))
    opening = F.lag("closing_bal").over(Window.partitionBy("acct_no").orderBy("month"))
    expected = F.col("opening_bal") + F.col("credits") - F.col("debits")
    return (months.withColumn("opening_bal", opening)
            .select("acct_no", "month", "opening_bal", "credits", "debits", "closing_bal",
                    (F.col("closing_bal") - expected).cast("decimal(31,2)").alias("difference"), "movements"))


def average_daily_balances(spark: SparkSession, tables_dir: str, first: str = "2024-01-01", last: str = "2024-06-30") -> DataFrame:
    """Mean of each account's end-of-day balances per month, over the days from ``first`` to ``last``.

    A balance holds until the next day with movements. Days before an account's first
    movement don't count; movements before the period still set its balance.
    """
    begin, end = F.lit(first).cast("date"), F.date_add(F.lit(last).cast("date"), 1)
    days = _movements(spark, tables_dir).where("bal is not null").groupBy("acct_no", "day").agg(_last_balance().alias("bal"))
    following = F.lead("day").over(Window.partitionBy("acct_no").orderBy("day"))
    held = (days.select("acct_no", "bal", F.greatest("day", begin).alias("since"), F.least(F.coalesce(following, end), end).alias("until"))
            .where("since < until"))
    month = F.explode(F.sequence(F.trunc("since", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("interval 1 month")))
    counted = F.datediff(F.least("until", F.add_months("month", 1)), F.greatest("since", "month"))
    return (held.withColumn("month", month).withColumn("days", counted)
            .groupBy("acct_no", F.date_format("month", "yyyy-MM").alias("month"))
            .agg(F.sum("days").cast("int").alias("days"),
                 (F.sum(F.col("bal") * F.col("days")).cast("double") / F.sum("days")).alias("avg_bal")))
