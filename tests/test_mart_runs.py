"""The contract table build: full overwrite, rerun gives the same table, the stock count is
observed during the write, and the masked copy hides identifiers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fleetmart.plans import feeds, mart
from fleetmart.plans.target import EUR_AMOUNT_STEMS, contract_table_schema
from tests.conftest import data_dir
from tests.oracle import duck, normalized


def test_contract_table_rerun_and_masked_copy(spark):
    base = tempfile.mkdtemp(prefix="mart-")
    dest, masked = os.path.join(base, "table"), os.path.join(base, "masked")
    src = mart.mart_inputs(spark, data_dir("odd"))
    stock = mart.refresh_contract_table(spark, src, dest, masked_dest=masked)
    table = spark.read.parquet(dest)
    assert table.schema == contract_table_schema()
    # Stock rows appended before enrichment; repeated master keys may multiply them after.
    appended = feeds.stock_rows_by_subsidiary(spark, data_dir("odd")).agg(F.sum("stock_rows")).first()[0]
    assert stock == appended <= table.where(F.col("SOURCE_TABLE") == "STOCK").count()
    first = normalized(table.collect())
    assert mart.refresh_contract_table(spark, src, dest, masked_dest=masked) == stock
    table = spark.read.parquet(dest)
    assert normalized(table.collect()) == first

    copy = spark.read.parquet(masked)
    assert copy.count() == len(first)
    assert copy.where(F.col("CUSTOMER_NAME").isNotNull() & (F.col("CUSTOMER_NAME") != "MASKED")).count() == 0
    vins = table.select("VIN").where(F.col("VIN").isNotNull()).distinct().count()
    assert copy.select("VIN").where(F.col("VIN").isNotNull()).distinct().count() == vins
    assert copy.join(table, "VIN").count() == 0 if vins else True


def test_every_target_column_is_filled_somewhere(spark):
    src = mart.mart_inputs(spark, data_dir("sf0.01"))
    table = mart.build_contract_mart(src)
    counts = table.select(*[F.count(c).alias(c) for c in table.columns]).collect()[0].asDict()
    # Columns only a feed absent from these inputs (second fleet and sales feeds,
    # depreciation history) or no feed at all would fill.
    never = {"LAST_KNOWN_KM_DATE", "EST_END_BOOK_VALUE_AM_LOC", "EST_END_BOOK_VALUE_AM_EUR",
             "PRICE_ACCESSORIES_AM_LOC", "PRICE_ACCESSORIES_AM_EUR", "TECHNICAL_RV_AM_LOC",
             "TECHNICAL_RV_AM_EUR", "LOADING_RV_AM_LOC", "LOADING_RV_AM_EUR",
             "MONTHLY_DEPRECIATION_AM_LOC", "MONTHLY_DEPRECIATION_AM_EUR",
             "PRICE_OPTIONAL_DISC_AM_LOC", "PRICE_OPTIONAL_DISC_AM_EUR"}
    empty = {c for c, n in counts.items() if n == 0}
    assert empty <= never, empty - never


def test_full_table_has_every_feed_column_and_euro_amount(spark):
    table = mart.contract_table_full(spark, data_dir("sf0.01"))
    assert table.schema == contract_table_schema()
    con = duck(data_dir("sf0.01"))
    sources = dict(table.groupBy("SOURCE_TABLE").count().collect())
    assert set(sources) == {"FLEET", "FLEET_CSV", "FLEET_LP", "ORDER", "UCS_AGG", "UCS_AGG_LP", "STOCK"}
    assert sources["FLEET_LP"] >= con.execute("SELECT count(*) FROM fleet_secondary").fetchone()[0]
    assert sources["UCS_AGG_LP"] >= con.execute("SELECT count(*) FROM used_car_sales_secondary").fetchone()[0]
    filled = table.select(*[F.count(c).alias(c) for c in table.columns]).first().asDict()
    print("EMPTY", {c for c, n in filled.items() if not n})
    for stem in EUR_AMOUNT_STEMS:
        local, euro = F.col(f"{stem}_LOC"), F.col(f"{stem}_EUR")
        if f"{stem}_LOC" in table.columns and stem != "EST_END_BOOK_VALUE_AM":
            rate = F.when(F.coalesce("CURRENCY_ISO", F.lit("EUR")) == "EUR", 1.0).otherwise(F.col("EXCHANGE_RATE"))
            off = table.where(local.isNotNull() & ~F.coalesce(F.abs(euro - local / rate) < 0.01, F.lit(False)))
            assert off.count() == 0, stem


def test_second_back_office_feeds_keep_rows(spark):
    con = duck(data_dir("sf0.01"))
    for job, table, tag in ((feeds.feed_fleet_secondary, "fleet_secondary", "FLEET_LP"),
                            (feeds.feed_used_sales_secondary, "used_car_sales_secondary", "UCS_AGG_LP")):
        rows = job(spark, data_dir("sf0.01")).where(F.col("SOURCE_TABLE") == tag)
        assert rows.count() == con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
