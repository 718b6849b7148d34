"""Periods of time: overlapping ones merged, and days counted by month without a row for each day.

A period runs from its first day to the day before its end; a null end is open.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for an open end.
NEVER = dt.date(9999, 12, 31)


def merge_periods(periods: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Per ``keys``, the periods in which at least one of ``periods`` runs, and the start of the next (``next_start``).

    Periods that touch become one. Periods without a day are left out; open ends become :data:`NEVER`.
    """
    given = periods.select(*keys, F.col(start).alias("start"), F.coalesce(end, F.lit(NEVER)).alias("end")).where("start < end")
    order = Window.partitionBy(*keys).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before >= F.col("start"), 0).otherwise(1)
    numbered = given.withColumn("opens", opens).withColumn("number", F.sum("opens").over(order))
    merged = numbered.groupBy(*keys, "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.withColumn("next_start", F.lead("start").over(Window.partitionBy(*keys).orderBy("start"))).drop("number")


def days_by_month(periods: DataFrame, first: dt.date, last: dt.date, start: str = "start", end: str = "end") -> DataFrame:
    """``periods`` cut at month ends: a row per ``month`` from ``first`` to ``last`` that has days of it, with their number ``days``."""
    begin = F.greatest(F.col(start), F.lit(first))
    stop: Column = F.least(F.col(end), F.add_months(F.lit(last), 1))
    months = F.sequence(F.trunc(begin, "month"), F.trunc(F.date_sub(stop, 1), "month"), F.expr("INTERVAL 1 MONTH"))
    cut = periods.where(begin < stop).withColumn("month", F.explode(months))
    return cut.withColumn("days", F.datediff(F.least(stop, F.add_months("month", 1)), F.greatest(begin, F.col("month"))).cast("long"))
