"""Exchange rates and conversion of local-currency amounts to euro.

Rates are local units per euro, so a local amount converts as ``amount / rate``.
A currency's usable rate is the greatest rate on its newest validity date; a
missing, NULL or zero rate defaults to 1 and the row is flagged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.operators.relational import latest_per_key

BASE_CURRENCY = "EUR"


def latest_rates(rates: DataFrame) -> DataFrame:
    """One row per currency: its newest non-NULL validity date and the greatest rate on it.

    Rows with a NULL date are ignored, so a currency with only such rows is
    absent. Zero and negative rates are kept as they are.
    """
    dated = rates.where(F.col("CURRENCYCODE").isNotNull() & F.col("VALIDITYDATE").isNotNull())
    return (latest_per_key(dated.select("CURRENCYCODE", "VALIDITYDATE", "AVGRATE"),
                           "CURRENCYCODE", "VALIDITYDATE", ["AVGRATE"]))


def enrich_rate(df: DataFrame, rates: DataFrame | None, currency: str = "CD_CURRENCY",
                rate_col: str = "EXCHANGE_RATE", flag_col: str = "RATE_DEFAULTED",
                base: str = BASE_CURRENCY) -> DataFrame:
    """Attach each row's usable rate and whether it was defaulted.

    ``rate_col`` is the currency's newest rate, or 1 when there is none, it is
    NULL or it is 0. ``flag_col`` is true when 1 was substituted for a row not
    known to be in ``base`` (a NULL currency counts as unknown). ``rates=None``
    means no rate table: every rate defaults. The reduced rate table has one
    row per currency.
    """
    if rates is None:
        raw = F.lit(None).cast("double")
        joined = df.withColumn("__raw_rate", raw)
    else:
        newest = latest_rates(rates).select(F.col("CURRENCYCODE").alias("__ccy"),
                                            F.col("AVGRATE").alias("__raw_rate"))
        joined = df.join(newest, F.expr(f"`{currency}` = __ccy"), "left").drop("__ccy")
    defaulted = (f"coalesce((__raw_rate IS NULL OR __raw_rate = 0) AND "
                 f"(`{currency}` IS NULL OR `{currency}` != '{base}'), false)")
    return (joined.withColumns({rate_col: F.expr("coalesce(nullif(__raw_rate, 0D), 1D)"),
                                flag_col: F.expr(defaulted)})
                  .drop("__raw_rate"))


def to_base(amount: str | Column, currency: str | Column, rate: str | Column,
            base: str = BASE_CURRENCY) -> Column:
    """Euro value of a local amount: unchanged when the currency is ``base`` or NULL."""
    a = F.col(amount) if isinstance(amount, str) else amount
    c = F.col(currency) if isinstance(currency, str) else currency
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.when(c.isNull() | (c == F.lit(base)), a).otherwise(a / r)


def convert_currency(df: DataFrame, stems: Sequence[str], currency: str = "CD_CURRENCY",
                     rate: str = "EXCHANGE_RATE", base: str = BASE_CURRENCY) -> DataFrame:
    """Write a ``<stem>_EUR`` twin of every ``<stem>_LOC`` amount in one projection."""
    have = set(df.columns)
    cond = f"`{currency}` IS NULL OR `{currency}` = '{base}'"
    return df.withColumns({f"{s}_EUR": F.expr(f"CASE WHEN {cond} THEN `{s}_LOC` ELSE `{s}_LOC` / `{rate}` END")
                           for s in stems if f"{s}_LOC" in have})
