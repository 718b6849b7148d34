"""The contract table: every feed conformed, gap-filled from the masters, enriched, converted.

Plan shape, chosen for scale:

1. Each feed is mapped, padded to the target schema and cast on its own
   (narrow projections, pushed-down period filters).
2. The feeds are stacked with ``UNION ALL``; only the used-car feed is
   deduplicated (a shuffle of that feed alone).
3. Stock rows are the running master contracts no feed reports: an anti join
   against the feeds' raw key columns, never a collected key list.
4. All per-contract lookups (contract and vehicle masters, battery, mileage,
   accounting, depreciation) are folded into one narrow facts table, so the
   wide contract rows are shuffled once, on (subsidiary, contract).
5. Subsidiaries and rates are one row per key; Spark broadcasts them when
   their size estimate is under the broadcast threshold (and adaptive
   execution re-checks the real size). Conversion and overdue derivations
   are projections.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetmart.functions import columns as X
from fleetmart.functions.masking import default_policy, mask_columns
from fleetmart.operators import feeds as feed_ops
from fleetmart.operators.currency import convert_currency, enrich_rate
from fleetmart.operators.enrich import contract_facts, enrich_subsidiary
from fleetmart.operators.relational import lookup, union_feeds
from fleetmart.operators.schema import conform_columns
from fleetmart.plans.common import AS_OF, PERIOD, fleet_period, inputs
from fleetmart.plans.target import EUR_AMOUNT_STEMS, contract_table_schema
from fleetmart.session import table_path
from fleetmart.sources.sinks import overwrite_table

log = logging.getLogger("fleetmart")


@dataclass
class MartInputs:
    """The contract table's inputs; optional feeds and histories may be ``None``."""

    fleet: DataFrame
    fleet_manual: DataFrame
    orders: DataFrame
    used_sales: DataFrame
    contracts: DataFrame
    vehicles: DataFrame
    subsidiaries: DataFrame
    rates: DataFrame | None = None
    battery_specs: DataFrame | None = None
    mileage: DataFrame | None = None
    accounting: DataFrame | None = None
    depreciation: DataFrame | None = None
    fleet_secondary: DataFrame | None = None
    used_sales_secondary: DataFrame | None = None


def conformed_feeds(src: MartInputs, schema: StructType, as_of: dt.date,
                    manual_rows: DataFrame | None = None) -> DataFrame:
    """The reported feeds conformed to ``schema`` and stacked (no stock rows yet).

    ``manual_rows`` are the manual rows kept by the precedence rule, when
    already computed.
    """
    if manual_rows is None:
        manual_rows = feed_ops.manual_feed_rows(src.fleet_manual, src.fleet)
    feeds = [feed_ops.feed_fleet(src.fleet), feed_ops.map_fleet_manual(manual_rows)]
    if src.fleet_secondary is not None:
        feeds.append(feed_ops.feed_fleet_secondary(src.fleet_secondary))
    feeds += [feed_ops.feed_orders(src.orders), feed_ops.feed_used_sales(src.used_sales, as_of)]
    if src.used_sales_secondary is not None:
        feeds.append(feed_ops.feed_used_sales_secondary(src.used_sales_secondary))
    return union_feeds(conform_columns(f, schema) for f in feeds)


def reported_contract_keys(src: MartInputs, manual_rows: DataFrame | None = None) -> DataFrame:
    """``KEY_CONTRACT`` of every row the feeds report, taken from the raw key columns.

    Deduplicating a feed cannot change its set of keys, so the anti join of
    the stock gap fill reads one narrow column per feed instead of the
    deduplicated, conformed union.
    """
    if manual_rows is None:
        manual_rows = feed_ops.manual_feed_rows(src.fleet_manual, src.fleet)
    manual = manual_rows.select(X.composite_key("CD_COMPANY", "CD_CONTRACT").alias("KEY_CONTRACT"))
    keys = [src.fleet.select("KEY_CONTRACT"), manual, src.orders.select("KEY_CONTRACT"),
            src.used_sales.select("KEY_CONTRACT")]
    keys += [f.select("KEY_CONTRACT") for f in (src.fleet_secondary, src.used_sales_secondary)
             if f is not None]
    return union_feeds(keys)


def build_contract_mart(src: MartInputs, as_of: dt.date = AS_OF,
                        schema: StructType | None = None,
                        stock_count: Observation | None = None) -> DataFrame:
    """The enriched contract table as one lazy plan.

    ``stock_count``, when given, observes the number of stock rows appended;
    it is filled once the returned frame has been written.
    """
    schema = schema or contract_table_schema()
    manual_rows = feed_ops.manual_feed_rows(src.fleet_manual, src.fleet)
    reported = conformed_feeds(src, schema, as_of, manual_rows)
    missing = feed_ops.unreported_contracts(src.contracts, reported_contract_keys(src, manual_rows))
    added = conform_columns(feed_ops.feed_stock(missing, src.vehicles, as_of), schema)
    if stock_count is not None:
        added = added.observe(stock_count, F.count(F.lit(1)).alias("stock_rows"))
    mart = reported.unionByName(added)

    facts = contract_facts(src.contracts, src.vehicles, src.battery_specs, src.mileage,
                           src.accounting, src.depreciation, as_of)
    fact_cols = [c for c in facts.columns if c not in ("__sub", "__contract", "__VIN")]
    columns = {c: c for c in fact_cols}
    columns["VIN"] = "__VIN"
    mart = lookup(mart, facts, {"SUBSIDIARY_CODE": "__sub", "CONTRACT_NUMBER": "__contract"},
                  columns, fill=["VIN"])
    mart = enrich_subsidiary(mart, src.subsidiaries)
    mart = mart.withColumn("CURRENCY_ISO", F.col("CD_CURRENCY"))
    mart = enrich_rate(mart, src.rates, currency="CURRENCY_ISO")
    mart = convert_currency(mart, EUR_AMOUNT_STEMS, currency="CURRENCY_ISO")
    mart = mart.withColumns({
        "OVERDUE_FLAG": X.overdue_flag("OVERDUE_FLAG", "EST_RETURN_DATE", as_of),
        "OVERDUE_DAYS_CURRENT": X.overdue_days("OVERDUE_DAYS_CURRENT", "EST_RETURN_DATE", as_of),
    })
    return conform_columns(mart, schema)


def mart_inputs(spark: SparkSession, source_dir: str, period: dt.date = PERIOD) -> MartInputs:
    """Read the contract table's inputs from a folder of tables."""
    t = inputs(spark, source_dir)
    return MartInputs(fleet=fleet_period(t, period), fleet_manual=t.fleet_manual,
                      orders=t.lease_orders, used_sales=t.used_car_sales,
                      contracts=t.contract_master, vehicles=t.vehicle_master,
                      subsidiaries=t.subsidiaries, rates=t.fx_rates,
                      battery_specs=t.battery_specs, mileage=t.mileage_readings,
                      accounting=t.lease_accounting)


def refresh_contract_table(spark: SparkSession, src: MartInputs, dest: str,
                           as_of: dt.date = AS_OF, partitions: int | None = None,
                           masked_dest: str | None = None) -> int:
    """Build the contract table, overwrite ``dest`` in full and write its masked copy.

    Returns the number of stock rows appended (also logged). The masked copy
    is made from the table just written, so it always matches it. A rerun
    after a stop overwrites both tables with the same rows.
    """
    obs = Observation("stock_rows")
    mart = build_contract_mart(src, as_of, stock_count=obs)
    overwrite_table(mart, dest, partitions=partitions)
    stock_rows = int(obs.get.get("stock_rows", 0))
    log.info("contract table %s: %d stock rows added", dest, stock_rows)
    if masked_dest:
        written = spark.read.parquet(dest)
        overwrite_table(mask_columns(written, default_policy()), masked_dest)
    return stock_rows


CONTRACT_MART_COLUMNS = ["SOURCE_TABLE", "SUBSIDIARY_CODE", "CONTRACT_NUMBER", "KEY_CONTRACT",
                         "SNAPSHOT_PERIOD", "VEHICLECODE", "EXCHANGE_RATE", "RATE_DEFAULTED",
                         "PRICE_VEHICLE_AM_LOC", "PRICE_VEHICLE_AM_EUR", "ACT_TOTAL_KM",
                         "INVESTMENT_AM_LOC", "HUB_NAME"]


def contract_mart_build(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                        period: dt.date = PERIOD) -> DataFrame:
    """Build the contract table as of ``as_of``, overwrite it, mask it, and read it back.

    One row per source row (repeated master keys multiply rows). Returns the
    written table's key, lookup and currency columns.
    """
    dest = table_path(spark, "contract_table", source_dir)
    refresh_contract_table(spark, mart_inputs(spark, source_dir, period), dest, as_of,
                           masked_dest=dest + "_masked")
    return spark.read.parquet(dest).select(*CONTRACT_MART_COLUMNS)


def contract_table_full(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                        period: dt.date = PERIOD) -> DataFrame:
    """The contract table with all its columns, built from both back offices' feeds and all histories."""
    t = inputs(spark, source_dir)
    src = replace(mart_inputs(spark, source_dir, period), depreciation=t.lease_depreciation,
                  fleet_secondary=t.fleet_secondary, used_sales_secondary=t.used_car_sales_secondary)
    dest = table_path(spark, "contract_table_full", source_dir)
    refresh_contract_table(spark, src, dest, as_of, masked_dest=dest + "_masked")
    return spark.read.parquet(dest)


def contract_table_audit(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                         period: dt.date = PERIOD) -> DataFrame:
    """Audit of the contract table per subsidiary and source.

    Rows, distinct contract keys, rows the contract master could not enrich
    (no vehicle code), rows whose rate was defaulted, and the vehicle value in
    euro. Built on the same lazy plan as the table, so it can run before a
    write to check what the write would publish.
    """
    table = build_contract_mart(mart_inputs(spark, source_dir, period), as_of)
    return (table.groupBy("SUBSIDIARY_CODE", "SOURCE_TABLE")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("KEY_CONTRACT").alias("contracts"),
                 F.count(F.when(F.col("VEHICLECODE").isNull(), 1)).alias("no_vehicle_code"),
                 F.count(F.when(F.col("RATE_DEFAULTED"), 1)).alias("rate_defaulted"),
                 F.sum("PRICE_VEHICLE_AM_EUR").alias("vehicle_value_eur")))


def fleet_value_by_subsidiary_source(spark: SparkSession, source_dir: str,
                                     period: dt.date = PERIOD,
                                     as_of: dt.date = AS_OF) -> DataFrame:
    """Contracts per subsidiary and source, and what their vehicles are worth in euro.

    Sources are the automated fleet of ``period``, the manual files the
    precedence rule keeps, and running master contracts neither of them
    reports (stock). Prices convert at each currency's newest rate.
    """
    t = inputs(spark, source_dir)
    fleet = fleet_period(t, period)
    cols = ["SOURCE_TABLE", "SUBSIDIARY_CODE", "KEY_CONTRACT", "PRICE_VEHICLE_AM_LOC", "CD_CURRENCY"]
    reported = (feed_ops.feed_fleet(fleet).select(*cols)
                .unionByName(feed_ops.feed_fleet_manual(t.fleet_manual, fleet).select(*cols)))
    missing = feed_ops.unreported_contracts(t.contract_master, reported.select("KEY_CONTRACT"))
    rows = reported.unionByName(feed_ops.feed_stock(missing, t.vehicle_master, as_of).select(*cols))
    rows = enrich_rate(rows, t.fx_rates)
    rows = convert_currency(rows, ["PRICE_VEHICLE_AM"])
    return (rows.groupBy(F.col("SUBSIDIARY_CODE").alias("subsidiary"),
                         F.col("SOURCE_TABLE").alias("source"))
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.sum("PRICE_VEHICLE_AM_EUR").alias("vehicle_value_eur")))
