"""How vehicles are used, what they will cost, what they bring, and who leases them where."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmart.operators import currency as fx
from fleetmart.operators.periods import NEVER, days_by_month, merge_periods
from fleetmart.operators.relational import exclude_covered_groups, latest_batch, latest_per_key
from fleetmart.plans.common import PERIOD, fleet_period, inputs


def vehicle_utilisation(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2024, 12, 1),
                        last: dt.date = dt.date(2025, 11, 1)) -> DataFrame:
    """Days on lease and days idle of all vehicles, per subsidiary and month from ``first`` to ``last``.

    A vehicle is idle from its first lease on while none runs, until a car of one of its leases is sold.
    """
    t = inputs(spark, source_dir)
    vehicle = ["subsidiaryCode", "vehicleCode"]
    start, end = (F.to_date(name) for name in ("contractRealStartDate", "contractDateTermination"))
    leases = (t.contract_master.select(*vehicle, "contractCode", start.alias("from"), end.alias("to"))
              .where("vehicleCode IS NOT NULL AND from IS NOT NULL AND (to IS NULL OR from < to)").distinct())
    sales = t.used_car_sales.groupBy(F.col("CD_COMPANY").alias("subsidiaryCode"), F.col("CD_CONTRACT").alias("contractCode")).agg(
        F.min("USED_CAR_SALE_DATE").alias("sold"))
    sold = leases.join(sales, ["subsidiaryCode", "contractCode"]).groupBy(*vehicle).agg(F.min("sold").alias("sold"))
    used = merge_periods(leases, vehicle, "from", "to")
    idle = used.join(sold, vehicle, "left").select(
        *vehicle, F.col("end").alias("start"), F.least(F.coalesce("next_start", F.lit(NEVER)), F.coalesce("sold", F.lit(NEVER))).alias("end"))
    days = days_by_month(used.select(*vehicle, "start", "end", F.lit(True).alias("leased")).unionByName(
        idle.withColumn("leased", F.lit(False))), first, last)
    by_vehicle = days.groupBy(*vehicle, "month").agg(*[
        F.sum(F.when(F.col("leased") == leased, F.col("days")).otherwise(0)).alias(name)
        for leased, name in ((True, "leased_days"), (False, "idle_days"))])
    return (by_vehicle.groupBy("subsidiaryCode", "month")
            .agg(F.count("*").alias("vehicles"), F.sum("leased_days").alias("leased_days"), F.sum("idle_days").alias("idle_days"))
            .withColumn("utilisation", F.col("leased_days") / (F.col("leased_days") + F.col("idle_days"))))


def depreciation_forecast(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2025, 12, 1),
                          last: dt.date = dt.date(2026, 11, 1)) -> DataFrame:
    """Expected depreciation of running contracts in euro, per subsidiary and month from ``first`` to ``last``.

    Each contract counts once, in its last month. A running sum from the last month back to the first then
    gives every month the contracts that still run in it.
    """
    t = inputs(spark, source_dir)
    keys = ["subsidiaryCode", "contractCode"]
    amounts = latest_per_key(t.lease_depreciation, keys, "cutOffDate", ["monthlyDepreciationAmount"]).where(
        "monthlyDepreciationAmount IS NOT NULL")
    running = t.contract_master.groupBy(*keys).agg(
        F.max("contractDateForecastTermination").alias("end"), F.max("contractDateTermination").alias("terminated")).where(
        "terminated IS NULL AND end IS NOT NULL")
    month = F.least(F.trunc("end", "month"), F.lit(last))
    ending = (amounts.join(running, keys).groupBy("subsidiaryCode", month.alias("month"))
              .agg(F.count("*").alias("contracts"), F.sum("monthlyDepreciationAmount").alias("amount"))
              .where(F.col("month") >= F.lit(first)))
    # A month in which no contract ends gets a row of its own; there are at most twelve for each subsidiary.
    months = ending.groupBy("subsidiaryCode").agg(F.max("month").alias("last")).select(
        "subsidiaryCode", F.explode(F.sequence(F.lit(first), F.col("last"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    later = Window.partitionBy("subsidiaryCode").orderBy(F.col("month").desc())
    local = months.join(ending, ["subsidiaryCode", "month"], "left").select(
        "subsidiaryCode", "month", F.sum("contracts").over(later).alias("contracts"), F.sum("amount").over(later).alias("amount"))
    currencies = t.subsidiaries.select("subsidiaryCode", "CURRENCYCODE")
    rated = fx.enrich_rate(local.join(currencies, "subsidiaryCode", "left"), t.fx_rates, "CURRENCYCODE")
    return rated.select("subsidiaryCode", "month", "contracts", (F.col("amount") / F.col("EXCHANGE_RATE")).alias("depreciation_eur"))


def rates_at(asked: DataFrame, rates: DataFrame, currency: str, date: str) -> DataFrame:
    """For each distinct ``currency`` and ``date`` of ``asked``, the newest rate that was known then.

    Rates and questions are stacked and read in the order of their dates. There are no more
    questions than days in each currency, however many rows ask.
    """
    known = (rates.where("CURRENCYCODE IS NOT NULL AND VALIDITYDATE IS NOT NULL AND AVGRATE IS NOT NULL")
             .groupBy(F.col("CURRENCYCODE").alias(currency), F.col("VALIDITYDATE").alias(date)).agg(F.max("AVGRATE").alias("rate")))
    questions = asked.select(currency, date).where(F.col(currency).isNotNull() & F.col(date).isNotNull()).distinct()
    both = known.withColumn("asks", F.lit(False)).unionByName(
        questions.withColumns({"rate": F.lit(None).cast("double"), "asks": F.lit(True)}))
    found = F.when(~F.col("asks"), F.struct(F.col(date).alias("RATE_DATE"), "rate"))
    newest = F.last(found, ignorenulls=True).over(Window.partitionBy(currency).orderBy(date, "asks"))
    return both.withColumn("newest", newest).where("asks").select(currency, date, "newest.RATE_DATE", "newest.rate")


def used_sales_in_euro(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sold car of both back offices in euro, at the rate of its sale date."""
    t = inputs(spark, source_dir)

    def sales(feed: DataFrame, source: str, contract: str, currency: str) -> DataFrame:
        known = feed.where("CAR_SOLD_Y_N = 'Y' AND USED_CAR_SALE_DATE IS NOT NULL")
        return known.drop("DATE_REFRESH").distinct().select(
            F.lit(source).alias("SOURCE_TABLE"), "CD_COMPANY", F.col(contract).alias("CONTRACT_NUMBER"), "USED_CAR_SALE_DATE",
            F.col(currency).alias("CD_CURRENCY"), "USED_CAR_SALE_AMOUNT", "NET_BOOK_VALUE", "UCS_RESULT")

    rows = sales(t.used_car_sales, "UCS_AGG", "CD_CONTRACT", "CD_CURRENCY").unionByName(
        sales(t.used_car_sales_secondary, "UCS_AGG_LP", "CONTRACT_NUMBER", "CURRENCY"))
    key = ["CD_CURRENCY", "USED_CAR_SALE_DATE"]
    rated = rows.join(rates_at(rows, t.fx_rates, *key), key, "left")
    missing = F.col("rate").isNull() | (F.col("rate") == 0)

    def euro(amount: str) -> Column:
        return fx.to_base(amount, "CD_CURRENCY", "EXCHANGE_RATE")

    return (rated.withColumns({"EXCHANGE_RATE": F.when(missing, 1.0).otherwise(F.col("rate")),
                               "RATE_DEFAULTED": missing & ~F.col("CD_CURRENCY").eqNullSafe("EUR")})
            .select("SOURCE_TABLE", "CD_COMPANY", "CONTRACT_NUMBER", "USED_CAR_SALE_DATE", "CD_CURRENCY", "RATE_DATE", "EXCHANGE_RATE",
                    "RATE_DEFAULTED", euro("USED_CAR_SALE_AMOUNT").alias("SALE_AM_EUR"), euro("NET_BOOK_VALUE").alias("BOOK_VALUE_AM_EUR"),
                    euro("UCS_RESULT").alias("RESULT_AM_EUR")))


def running_fleet(t, period: dt.date) -> DataFrame:
    """Reported contracts of ``period``: automated rows, or the newest manual campaign of subsidiaries without any.

    Contract numbers lose trailing blanks, and customer names their case and outer blanks.
    """
    auto = fleet_period(t, period)
    manual = latest_batch(exclude_covered_groups(t.fleet_manual, auto, "CD_COMPANY"), "CD_COMPANY", "CAMPAIGN")
    customer = F.nullif(F.upper(F.trim("THA_NORMALIZED_NAME")), F.lit(""))
    return auto.unionByName(manual, allowMissingColumns=True).select(
        "CD_COMPANY", F.rtrim("CD_CONTRACT").alias("CD_CONTRACT"), customer.alias("customer"), "CD_CURRENCY", "AVG_PRICE_VEHICLE")


def international_customers(spark: SparkSession, source_dir: str, period: dt.date = PERIOD) -> DataFrame:
    """Customers that lease in at least two countries, with these, their subsidiaries and contracts."""
    t = inputs(spark, source_dir)
    countries = t.subsidiaries.select(F.col("subsidiaryCode").alias("CD_COMPANY"), "ISO_COUNTRY_CODE")
    # One row per customer and subsidiary first: a large customer's contracts are counted in many tasks.
    by_company = (running_fleet(t, period).where("customer IS NOT NULL").select("customer", "CD_COMPANY", "CD_CONTRACT").distinct()
                  .groupBy("customer", "CD_COMPANY").agg(F.count("*").alias("contracts")))
    return (by_company.join(countries, "CD_COMPANY", "left").groupBy("customer")
            .agg(F.sort_array(F.collect_set("ISO_COUNTRY_CODE")).alias("countries"), F.count("CD_COMPANY").alias("subsidiaries"),
                 F.sum("contracts").alias("contracts"))
            .where(F.size("countries") >= 2))


def regional_fleet_report(spark: SparkSession, source_dir: str, period: dt.date = PERIOD) -> DataFrame:
    """Contracts, customers and vehicle value in euro of the running fleet: in total, by hub, country and subsidiary."""
    t = inputs(spark, source_dir)
    regions = t.subsidiaries.select(F.col("subsidiaryCode").alias("CD_COMPANY"), F.col("HUBCODE").alias("HUB_NAME"),
                                    F.col("ISO_COUNTRY_CODE").alias("COUNTRY_CODE_ISO"))
    rows = fx.enrich_rate(running_fleet(t, period), t.fx_rates).withColumn(
        "price", fx.to_base("AVG_PRICE_VEHICLE", "CD_CURRENCY", "EXCHANGE_RATE")).join(regions, "CD_COMPANY", "left")
    places = ["HUB_NAME", "COUNTRY_CODE_ISO", "CD_COMPANY"]
    contracts = rows.groupBy(*places, "CD_CONTRACT").agg(F.max("price").alias("price"))
    # The number of a grouping has a bit for each column that is summed over; it tells a null place from a total.
    counted = contracts.rollup(*places).agg(F.grouping_id().alias("grouping"), F.count("*").alias("contracts"),
                                            F.sum("price").alias("vehicle_value_eur"))
    # A customer of several places counts once at each level, so the levels are formed before counting.
    customers = (rows.where("customer IS NOT NULL")
                 .groupingSets([[*places[:kept], "customer"] for kept in range(4)], *places, "customer")
                 .agg(F.shiftright(F.grouping_id(), 1).alias("grouping"))
                 .groupBy("grouping", *places).agg(F.count("*").alias("customers")))
    same = [counted[name].eqNullSafe(customers[name]) for name in ("grouping", *places)]
    level = F.element_at(F.array(*map(F.lit, ("subsidiary", "country", "hub", "total"))), F.bit_count(counted["grouping"]) + 1)
    return counted.join(customers, same, "left").select(
        level.alias("level"), *(counted[name] for name in places), "contracts",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"), "vehicle_value_eur")
