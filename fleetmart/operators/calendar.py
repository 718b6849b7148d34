"""Working-day calendars and refresh waves.

A working day is a weekday (by default Monday to Friday) that is not a
public holiday of the country. Its number is its ordinal among the working
days of its calendar month, counted from the 1st. The calendar is generated
per country with ``sequence``/``explode`` (no cross join) and numbered with a
running count per (country, month): a partition of at most 31 rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Days off every week, as Spark's dayofweek numbers (1 = Sunday, 7 = Saturday).
WEEKEND = (1, 7)


def working_day_calendar(countries: DataFrame, holidays: DataFrame, start: dt.date, end: dt.date,
                         country_col: str = "country", weekend: Sequence[int] = WEEKEND) -> DataFrame:
    """One row per (country, date) from ``start`` to ``end`` with ``is_working`` and ``working_day``.

    ``countries`` holds the countries in ``country_col`` (NULLs and repeats are
    dropped); ``holidays`` has ``country`` and ``holiday`` columns (repeats
    count once; holidays of other countries are ignored). Numbering starts on
    the 1st of each month even when ``start`` is later.
    """
    first = start.replace(day=1)
    days = (countries.where(F.col(country_col).isNotNull())
            .select(F.col(country_col).alias("country")).distinct()
            .select("country", F.explode(F.sequence(F.lit(first), F.lit(end))).alias("date")))
    off = (holidays.select("country", F.col("holiday").alias("date"))
           .where(F.col("date").isNotNull()).distinct().withColumn("__holiday", F.lit(True)))
    cal = days.join(off, ["country", "date"], "left")
    working = (~F.dayofweek("date").isin(*weekend)) & F.col("__holiday").isNull()
    month = Window.partitionBy("country", F.trunc("date", "month")).orderBy("date")
    numbered = (cal.withColumn("is_working", working)
                .withColumn("__n", F.sum(F.col("is_working").cast("int")).over(month)))
    return (numbered.where(F.col("date") >= F.lit(start))
            .select("country", "date", "is_working",
                    F.when(F.col("is_working"), F.col("__n").cast("int")).alias("working_day")))


def working_day_on(subsidiaries: DataFrame, holidays: DataFrame, as_of: dt.date,
                   country_col: str = "ISO_COUNTRY_CODE") -> DataFrame:
    """Each subsidiary row with ``working_day``: ``as_of``'s number in its country, NULL on a day off."""
    cal = (working_day_calendar(subsidiaries.select(F.col(country_col).alias("country")),
                                holidays, as_of, as_of)
           .select(F.col("country").alias("__country"), "working_day"))
    return subsidiaries.join(cal, F.col(country_col) == F.col("__country"), "left").drop("__country")


def due_for_refresh(subsidiaries: DataFrame, holidays: DataFrame, as_of: dt.date,
                    wave_col: str = "REFRESH_WAVE", country_col: str = "ISO_COUNTRY_CODE") -> DataFrame:
    """Subsidiaries whose wave equals ``as_of``'s working-day number in their country."""
    return (working_day_on(subsidiaries, holidays, as_of, country_col)
            .where(F.col("working_day") == F.col(wave_col)))
