"""Jobs over the feeds: mapped feeds, source precedence, stock gap fill and feed audits.

Every job takes ``(spark, source_dir)`` and returns a DataFrame; reporting
dates are keyword arguments defaulting to the December refresh.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetmart.functions.columns import composite_key
from fleetmart.operators import feeds as ops
from fleetmart.operators.relational import exclude_covered_groups, latest_batch
from fleetmart.operators.schema import conform_columns
from fleetmart.plans.common import AS_OF, PERIOD, fleet_period, inputs
from fleetmart.session import table_path
from fleetmart.sources.sinks import overwrite_table

log = logging.getLogger("fleetmart")


def feed_fleet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every automated fleet row mapped to contract-table names, tagged FLEET."""
    t = inputs(spark, source_dir)
    return ops.feed_fleet(t.fleet_auto).select(
        "SOURCE_TABLE", "SUBSIDIARY_CODE", "CONTRACT_NUMBER", "KEY_CONTRACT", "SNAPSHOT_PERIOD",
        "CUSTOMER_NAME", "PRODUCT_TYPE_HOLDING", "FUNDED_FLEET", "OVERDUE_FLAG",
        "OVERDUE_DAYS_CURRENT", "PRICE_VEHICLE_AM_LOC", "RV_BASE_AM_LOC", "VEHICLE_TYPE_HOLDING",
        "CD_CURRENCY", "EST_TOTAL_DURATION", "EST_TOTAL_KM")


def feed_fleet_manual(spark: SparkSession, source_dir: str, period: dt.date = PERIOD) -> DataFrame:
    """Manual fleet files of subsidiaries without an automated report for ``period``, newest campaign only."""
    t = inputs(spark, source_dir)
    return ops.feed_fleet_manual(t.fleet_manual, fleet_period(t, period)).select(
        "SOURCE_TABLE", "KEY_CONTRACT", "SUBSIDIARY_CODE", "CONTRACT_NUMBER", "CAMPAIGN",
        "SNAPSHOT_PERIOD", "PRICE_VEHICLE_AM_LOC", "EST_TOTAL_DURATION", "EST_TOTAL_KM",
        "FUNDED_FLEET")


def feed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of not-yet-started contracts, period derived from the insert time, tagged ORDER."""
    t = inputs(spark, source_dir)
    return ops.feed_orders(t.lease_orders).select(
        "SOURCE_TABLE", "SUBSIDIARY_CODE", "CONTRACT_NUMBER", "KEY_CONTRACT", "CUSTOMER_NAME",
        "ORDER_DATE", "RV_BASE_AM_LOC", "SNAPSHOT_PERIOD", "EST_TOTAL_DURATION", "EST_TOTAL_KM",
        "FUNDED_FLEET")


def feed_used_sales(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Used-car sales without exact repeats, with sale totals and days since sale, tagged UCS_AGG."""
    t = inputs(spark, source_dir)
    return ops.feed_used_sales(t.used_car_sales, as_of).select(
        "SOURCE_TABLE", "SUBSIDIARY_CODE", "CONTRACT_NUMBER", "KEY_CONTRACT", "SNAPSHOT_PERIOD",
        "SALE_DATE", "PROCEEDS_FROM_SALE_AM_LOC", "DATE_REFRESH", "TOTAL_SALE_AM_LOC",
        "ACT_TOTAL_DURATION_AT_SALE", "FUNDED_FLEET")


def feed_stock(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Stock rows of running master contracts with their vehicles, tagged STOCK."""
    t = inputs(spark, source_dir)
    return ops.feed_stock(t.contract_master, t.vehicle_master, as_of).select(
        "SOURCE_TABLE", "KEY_CONTRACT", "SUBSIDIARY_CODE", "CONTRACT_NUMBER", "VEHICLECODE",
        "SNAPSHOT_PERIOD", "CONTRACTUAL_KM", "CONTRACT_DURATION", "EST_TOTAL_DURATION",
        "EST_TOTAL_KM", "CUSTOMER_NAME", "BUY_BACK_AGREEMENT_FLAG", "VIN", "PRICE_VEHICLE_AM_LOC",
        "CD_CURRENCY")


def feed_union(spark: SparkSession, source_dir: str, period: dt.date = PERIOD,
               as_of: dt.date = AS_OF) -> DataFrame:
    """The reported feeds conformed to the contract table and stacked, one row per feed row.

    Only the returned columns of the contract schema are conformed, which keeps
    the plan as narrow as the result.
    """
    from fleetmart.plans.mart import conformed_feeds, mart_inputs
    from fleetmart.plans.target import contract_table_schema

    cols = ["SOURCE_TABLE", "SUBSIDIARY_CODE", "CONTRACT_NUMBER", "KEY_CONTRACT", "SNAPSHOT_PERIOD",
            "PRICE_VEHICLE_AM_LOC"]
    full = contract_table_schema()
    narrow = StructType([full[c] for c in cols])
    return conformed_feeds(mart_inputs(spark, source_dir, period), narrow, as_of)


STOCK_GAP_COLUMNS = ["SOURCE_TABLE", "SUBSIDIARY_CODE", "CONTRACT_NUMBER", "KEY_CONTRACT",
                     "SNAPSHOT_PERIOD", "VEHICLECODE"]


def stock_gap_fill(spark: SparkSession, source_dir: str, period: dt.date = PERIOD,
                   as_of: dt.date = AS_OF) -> DataFrame:
    """Running master contracts no feed reports, appended to the contract rows as stock.

    Writes the contract rows of the reported feeds (key columns) with the
    unreported stock rows appended - a full overwrite, so a rerun leaves the
    same table - logs how many stock rows were added and returns those rows
    as read back from the table.
    """
    from fleetmart.plans.mart import conformed_feeds, mart_inputs, reported_contract_keys
    from fleetmart.plans.target import contract_table_schema

    full = contract_table_schema()
    narrow = StructType([full[c] for c in STOCK_GAP_COLUMNS])
    src = mart_inputs(spark, source_dir, period)
    manual_rows = ops.manual_feed_rows(src.fleet_manual, src.fleet)
    reported = conformed_feeds(src, narrow, as_of, manual_rows)
    missing = ops.unreported_contracts(src.contracts, reported_contract_keys(src, manual_rows))
    added = conform_columns(ops.feed_stock(missing, src.vehicles, as_of), narrow)
    obs = Observation("stock_gap_fill")
    added = added.observe(obs, F.count(F.lit(1)).alias("stock_rows"))
    dest = table_path(spark, "contract_rows_with_stock", source_dir)
    overwrite_table(reported.unionByName(added), dest)
    log.info("stock gap fill: %d stock rows added", obs.get.get("stock_rows", 0))
    return (spark.read.parquet(dest).where(F.col("SOURCE_TABLE") == "STOCK")
            .select("SUBSIDIARY_CODE", "CONTRACT_NUMBER", "KEY_CONTRACT", "VEHICLECODE"))


def stock_rows_by_subsidiary(spark: SparkSession, source_dir: str, period: dt.date = PERIOD,
                             as_of: dt.date = AS_OF) -> DataFrame:
    """Audit count of stock rows the contract table gains, per subsidiary."""
    from fleetmart.plans.mart import mart_inputs, reported_contract_keys

    src = mart_inputs(spark, source_dir, period)
    added = ops.feed_stock(ops.unreported_contracts(src.contracts, reported_contract_keys(src)), src.vehicles, as_of)
    return (added.groupBy(F.col("SUBSIDIARY_CODE").alias("subsidiaryCode"))
            .agg(F.count(F.lit(1)).alias("stock_rows")))


def contracts_with_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every master contract paired with its vehicle-master record(s), unknown vehicles kept."""
    t = inputs(spark, source_dir)
    return ops.contracts_with_vehicles(t.contract_master, t.vehicle_master).select(
        "subsidiaryCode", "contractCode", "vehicleCode", "contractDateTermination",
        "vehicleIdentificationNumber", "vehCharJatoCode")


def unterminated_stock(spark: SparkSession, source_dir: str, cutoff_year: int = 2024) -> DataFrame:
    """Master contracts not terminated, or terminated no later than ``cutoff_year``."""
    t = inputs(spark, source_dir)
    return ops.stock_filter(t.contract_master, cutoff_year=cutoff_year).select(
        "subsidiaryCode", "contractCode", "contractDateTermination")


def uncovered_manual_subsidiaries(spark: SparkSession, source_dir: str,
                                  period: dt.date = PERIOD) -> DataFrame:
    """Subsidiaries whose manual files are used because no automated report covers ``period``."""
    t = inputs(spark, source_dir)
    rows = exclude_covered_groups(t.fleet_manual, fleet_period(t, period), "CD_COMPANY")
    return rows.groupBy("CD_COMPANY").agg(F.count(F.lit(1)).alias("manual_rows"))


def latest_manual_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each subsidiary's newest manual submission: campaign, its row count and snapshot date."""
    t = inputs(spark, source_dir)
    newest = latest_batch(t.fleet_manual.select("CD_COMPANY", "CAMPAIGN", "DATE_SNAPSHOT"),
                          "CD_COMPANY", "CAMPAIGN")
    return newest.groupBy("CD_COMPANY").agg(F.max("CAMPAIGN").alias("CAMPAIGN"),
                                            F.count(F.lit(1)).alias("campaign_rows"),
                                            F.max("DATE_SNAPSHOT").alias("DATE_SNAPSHOT"))


def used_sales_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of the used-car sales feed per subsidiary.

    Two aggregations: rows are first grouped on every column (combined
    map-side, so a heavily repeated row costs one entry per task), then per
    subsidiary.
    """
    t = inputs(spark, source_dir)
    sales = t.used_car_sales
    per_row = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (per_row.groupBy("CD_COMPANY")
            .agg(F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


FEED_KEYS = (("fleet_auto", "FLEET"), ("fleet_manual", "FLEET_CSV"),
             ("lease_orders", "ORDER"), ("used_car_sales", "UCS_AGG"))


def _feed_key_rows(t) -> DataFrame:
    parts = []
    for table, tag in FEED_KEYS:
        df = getattr(t, table)
        key = composite_key("CD_COMPANY", "CD_CONTRACT") if table == "fleet_manual" else F.col("KEY_CONTRACT")
        parts.append(df.select(key.alias("KEY_CONTRACT"), F.lit(tag).alias("source")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("KEY_CONTRACT").isNotNull())


def contracts_in_several_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract keys reported by two or more feeds, with the sorted list of those feeds.

    (key, feed) pairs are deduplicated first, so the per-key list holds at
    most one entry per feed however often a key repeats.
    """
    t = inputs(spark, source_dir)
    pairs = _feed_key_rows(t).distinct()
    return (pairs.groupBy("KEY_CONTRACT")
            .agg(F.count(F.lit(1)).cast("int").alias("source_count"),
                 F.sort_array(F.collect_list("source")).alias("sources"))
            .where(F.col("source_count") >= 2))


def feed_coverage_by_subsidiary(spark: SparkSession, source_dir: str,
                                period: dt.date = PERIOD) -> DataFrame:
    """Which feeds report each subsidiary and which one supplies its running contracts."""
    t = inputs(spark, source_dir)

    def counts(df: DataFrame, key: str, name: str, extra=None) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias(name)]
        if extra is not None:
            aggs.append(extra)
        return df.groupBy(F.col(key).alias("__k")).agg(*aggs)

    subs = t.subsidiaries.select("subsidiaryCode")
    parts = [
        counts(fleet_period(t, period), "CD_COMPANY", "fleet_rows"),
        counts(t.fleet_manual, "CD_COMPANY", "manual_rows",
               F.max(F.col("CAMPAIGN").isNotNull().cast("int")).alias("__has_campaign")),
        counts(t.lease_orders, "CD_COMPANY", "order_rows"),
        counts(t.used_car_sales, "CD_COMPANY", "sale_rows"),
        counts(t.contract_master, "subsidiaryCode", "master_rows"),
    ]
    out = subs
    for p in parts:
        out = out.join(p, F.col("subsidiaryCode") == F.col("__k"), "left").drop("__k")
    n = ["fleet_rows", "manual_rows", "order_rows", "sale_rows", "master_rows"]
    out = out.fillna(0, subset=n)
    primary = (F.when(F.col("fleet_rows") > 0, "FLEET")
                .when(F.col("__has_campaign") == 1, "FLEET_CSV")
                .when(F.col("master_rows") > 0, "STOCK").otherwise("NONE"))
    return out.select("subsidiaryCode", *[F.col(c).cast("bigint").alias(c) for c in n],
                      primary.alias("primary_source"))


# Target of the conformance example: names in mixed case, narrower and exact types.
CONFORM_TARGET = ("cd_company STRING, Cd_Contract STRING, campaign INT, vin STRING, "
                  "avg_price_vehicle DECIMAL(12,2), date_snapshot DATE, contract_duration INT")


def conform_to_target(spark: SparkSession, source_dir: str, target: str = CONFORM_TARGET) -> DataFrame:
    """The manual fleet feed conformed to ``target``: names matched ignoring case, padded, cast leniently."""
    t = inputs(spark, source_dir)
    return conform_columns(t.fleet_manual, target)


QUARANTINE_RULES = (
    ("missing key", "CD_COMPANY IS NULL OR CD_CONTRACT IS NULL"),
    ("missing period", "DATE_FROM IS NULL"),
    ("missing key_contract", "KEY_CONTRACT IS NULL"),
    ("key mismatch", "KEY_CONTRACT != CD_COMPANY || '_' || CD_CONTRACT"),
)


def quarantine_reason(rules=QUARANTINE_RULES):
    """The first failing rule's name, or NULL when every rule passes."""
    expr = "CASE " + " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in rules) + " END"
    return F.expr(expr)


def read_feed_with_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the automated feed with its declared schema, split clean rows from quarantined ones.

    Clean rows and quarantined rows (with their reason) are written to a table
    each. Returns the rows of both with their reason.
    """
    checked = inputs(spark, source_dir).fleet_auto.withColumn("quarantine_reason", quarantine_reason())
    passed = F.col("quarantine_reason").isNull()
    clean, quarantine = (table_path(spark, f"fleet_auto_{name}", source_dir) for name in ("clean", "quarantine"))
    overwrite_table(checked.where(passed).drop("quarantine_reason"), clean)
    overwrite_table(checked.where(~passed), quarantine)
    return (spark.read.parquet(clean).withColumn("quarantine_reason", F.lit(None).cast("string"))
            .unionByName(spark.read.parquet(quarantine))
            .select("CD_COMPANY", "CD_CONTRACT", "KEY_CONTRACT", "DATE_FROM", "quarantine_reason"))


def feed_fleet_secondary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The second back office's fleet report mapped to the contract table, tagged FLEET_LP."""
    return ops.feed_fleet_secondary(inputs(spark, source_dir).fleet_secondary).select(
        "SOURCE_TABLE", "SUBSIDIARY_CODE", "CONTRACT_NUMBER", "KEY_CONTRACT", "SNAPSHOT_PERIOD",
        "EST_END_BOOK_VALUE_AM_LOC", "EST_END_BOOK_VALUE_AM_EUR", "LAST_KNOWN_KM_DATE",
        "EST_TOTAL_DURATION", "EST_TOTAL_KM", "FUNDED_FLEET")


def feed_used_sales_secondary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The second back office's used-car sales mapped to the contract table, tagged UCS_AGG_LP."""
    return ops.feed_used_sales_secondary(inputs(spark, source_dir).used_car_sales_secondary).select(
        "SOURCE_TABLE", "SUBSIDIARY_CODE", "CONTRACT_NUMBER", "KEY_CONTRACT", "SNAPSHOT_PERIOD",
        "SALE_DATE", "USED_CAR_SALE_AMOUNT", "TECHNICAL_RV_AM_LOC", "LOADING_RV_AM_LOC",
        "EST_TOTAL_DURATION", "EST_TOTAL_KM", "FUNDED_FLEET")
