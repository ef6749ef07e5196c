"""Questions about what happened shortly before or after, without comparing pairs of rows.

Time is cut into cells, so a busy customer's rows spread over many tasks. In each
cell one sorted pass with running totals answers for all its rows at once.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trailing_totals(rows: DataFrame, key: str, time: str, amount: str, span: int, cell: int = 86_400) -> DataFrame:
    """(key, time, earlier, earlier_amount) of every moment at which a key has rows.

    ``earlier`` and ``earlier_amount`` are the number of rows of the same key, and the
    sum of their amounts, that lie before the moment by more than 0 and at most
    ``span`` seconds. ``time`` is in whole seconds and ``span`` a multiple of ``cell``.

    What lies in the trailing span is what came earlier in the moment's own cell, plus
    whole cells, less what came earlier in the first of them than the span reaches back.
    """
    if span % cell:
        raise ValueError(f"a span of {span} s is no multiple of {cell} s")
    cells = span // cell
    moments = (rows.groupBy(F.col(key).alias("key"), F.col(time).alias("at"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("s")).withColumn("cell", F.floor(F.col("at") / cell)))
    before = Window.partitionBy("key").orderBy("cell").rangeBetween(-cells, -1)
    whole = (moments.groupBy("key", "cell").agg(F.sum("n").alias("cell_n"), F.sum("s").alias("cell_s"))
             .select("key", "cell", F.sum("cell_n").over(before).alias("whole_n"), F.sum("cell_s").over(before).alias("whole_s"),
                     F.lit(True).alias("own")))
    asked = F.array(F.struct("cell", F.col("at").alias("until"), "n", "s", F.lit(True).alias("own")),
                    F.struct((F.col("cell") - cells).alias("cell"), (F.col("at") - span).alias("until"),
                             F.lit(0).cast("long").alias("n"), F.lit(None).alias("s"), F.lit(False).alias("own")))
    running = Window.partitionBy("key", "cell").orderBy("until").rangeBetween(Window.unboundedPreceding, -1)
    partial = (moments.select("key", "at", F.inline(asked))
               .select("*", F.sum("n").over(running).alias("part_n"), F.sum("s").over(running).alias("part_s"))
               .join(whole, ["key", "cell", "own"], "left"))

    def total(part: str, whole_part: str):
        own = F.coalesce(part, F.lit(0)) + F.coalesce(whole_part, F.lit(0))
        return F.sum(F.when(F.col("own"), own).otherwise(-F.coalesce(part, F.lit(0))))

    return partial.groupBy("key", "at").agg(total("part_n", "whole_n").alias("earlier"), total("part_s", "whole_s").alias("earlier_amount")) \
        .select(F.col("key").alias(key), F.col("at").alias(time), "earlier", "earlier_amount")


def passed_on(credits: DataFrame, debits: DataFrame, key: str, time: str, amount: str, span: int, share: Decimal) -> DataFrame:
    """(key, time, amount, n, passed) of all credits with one key, time and amount.

    They are ``passed`` on if the key has a debit more than 0 and at most ``span``
    seconds later, of at least ``share`` of the amount and at most all of it. Amounts
    are above zero.

    Cells are as long as the span, and as wide as the share, on a scale of powers. A
    fitting debit then lies in the credit's own cell, or the next in time or the one
    below in amount, and in each of these only one limit of time and one of amount is
    left to test. So it is enough to know the smallest and the largest debit so far.
    """
    if not 0 < share < 1:
        raise ValueError(f"the share must lie between 0 and 1, not {share}")
    # The shift keeps the limits of the cells away from round amounts.
    level = F.floor(F.log(F.col("amount").cast("double")) / -math.log(share) + 1 / math.pi).alias("level")
    base = [F.col(key).alias("key"), F.col(time).alias("at"), F.col(amount).alias("amount")]
    cell = F.floor(F.col("at") / span)

    def place(after: bool, order, tie: int, lower: bool, moved: int):
        return F.struct(F.lit(after).alias("after"), (cell + moved).alias("cell"), (F.col("level") - int(lower)).alias("level"),
                        order.cast("long").alias("order"), F.lit(tie).alias("tie"), F.lit(lower).alias("lower"))

    paid = (debits.select(*base).distinct().select("*", level)
            .select("key", "at", "amount", F.inline(F.array(place(False, -F.col("at"), 1, False, 0), place(True, F.col("at"), 0, False, 0))))
            .withColumns({"n": F.lit(None).cast("long"), "paid": F.col("amount")}))
    received = (credits.select(*base).groupBy("key", "at", "amount").agg(F.count(F.lit(1)).alias("n")).select("*", level)
                .select("key", "at", "amount", "n", F.inline(F.array(
                    *[place(False, -F.col("at"), 0, lower, 0) for lower in (False, True)],
                    *[place(True, F.col("at") + span, 1, lower, 1) for lower in (False, True)])))
                .withColumn("paid", F.lit(None).cast(debits.schema[amount].dataType)))
    so_far = (Window.partitionBy("key", "after", "cell", "level").orderBy("order", "tie")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fits = F.when(F.col("lower"), F.max("paid").over(so_far) >= F.col("amount") * F.lit(share)).otherwise(
        F.min("paid").over(so_far) <= F.col("amount"))
    return (received.unionByName(paid).withColumn("fits", fits).where("n is not null").groupBy("key", "at", "amount")
            .agg(F.max("n").alias("n"), F.coalesce(F.max("fits"), F.lit(False)).alias("passed"))
            .select(F.col("key").alias(key), F.col("at").alias(time), F.col("amount").alias(amount), "n", "passed"))
