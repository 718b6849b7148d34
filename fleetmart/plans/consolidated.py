"""One row per contract, from all feeds and the master."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.operators.relational import exclude_covered_groups, latest_batch, union_feeds
from fleetmart.plans.common import PERIOD, fleet_period, inputs

#: What each column is called in the sources; a source has one of these names or none.
KEYS = {"SUBSIDIARY_CODE": ("CD_COMPANY", "subsidiaryCode"), "CONTRACT_NUMBER": ("CD_CONTRACT", "CONTRACT_NUMBER", "contractCode")}
FACTS = {"START_DATE": ("CD_DAY_START", "CONTRACT_START_DATE", "contractRealStartDate"),
         "EST_RETURN_DATE": ("CD_DAY_RETURN", "CONTRACT_RETURN_DATE", "contractDateForecastTermination"),
         "MODEL_HOLDING": ("DESC_GENERIC_MODEL", "GENERIC_MODEL"),
         "VIN": ("VIN",)}


def best_known(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per contract of any of ``sources``, which are given best first.

    A fact comes from the best source that has it, and is the greatest value there. This takes
    one aggregation, combined before the shuffle, and no joins.
    """
    def column(rows: DataFrame, names: tuple[str, ...]) -> Column:
        return next((F.col(name) for name in names if name in rows.columns), F.lit(None))

    parts = [rows.select(F.lit(-rank).alias("rank"), *(F.rtrim(column(rows, names)).alias(key) for key, names in KEYS.items()),
                         *(column(rows, names).alias(fact) for fact, names in FACTS.items()))
             for rank, rows in enumerate(sources.values())]
    found = union_feeds(parts).groupBy(*KEYS).agg(
        F.sort_array(F.collect_set("rank"), asc=False).alias("ranks"),
        *(F.max(F.when(F.col(fact).isNotNull(), F.struct("rank", fact)))[fact].alias(fact) for fact in FACTS))
    names = F.array(*map(F.lit, sources))
    return found.withColumn("sources", F.transform("ranks", lambda rank: F.get(names, -rank))).select(
        *KEYS, F.get("sources", F.lit(0)).alias("SOURCE_TABLE"), "sources", *FACTS)


def consolidated_contracts(spark: SparkSession, source_dir: str, period: dt.date = PERIOD) -> DataFrame:
    """Every contract once, with the sources that know it and each fact from the best of them."""
    t = inputs(spark, source_dir)
    fleet = fleet_period(t, period)
    return best_known({
        "UCS_AGG": t.used_car_sales,
        "UCS_AGG_LP": t.used_car_sales_secondary,
        "FLEET": fleet,
        "FLEET_CSV": latest_batch(exclude_covered_groups(t.fleet_manual, fleet, "CD_COMPANY"), "CD_COMPANY", "CAMPAIGN"),
        "FLEET_LP": t.fleet_secondary,
        "ORDER": t.lease_orders,
        "STOCK": t.contract_master.where("contractDateTermination IS NULL"),
    })
