"""The monthly refresh: working days, due subsidiaries, freshness, quality, publication.

On each of the first working days of a month a wave of subsidiaries is
refreshed: those whose fleet report for the previous month has arrived get
their rows replaced in the current fleet table, snapshots are rotated, a
masked copy is published, and every subsidiary's outcome is reported.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.functions import columns as X
from fleetmart.functions import masking
from fleetmart.operators import calendar
from fleetmart.operators.quality import validate_rows
from fleetmart.operators.schema import conform_columns
from fleetmart.plans.common import AS_OF, PERIOD, fleet_period, inputs
from fleetmart.session import table_path
from fleetmart.sources import sinks
from fleetmart.sources.tables import register_tables

log = logging.getLogger("fleetmart")

CALENDAR_START = dt.date(2025, 11, 1)
CALENDAR_END = dt.date(2026, 1, 31)


def working_day_calendar(spark: SparkSession, source_dir: str, start: dt.date = CALENDAR_START,
                         end: dt.date = CALENDAR_END) -> DataFrame:
    """Working-day calendar of every subsidiary country from ``start`` to ``end``."""
    t = inputs(spark, source_dir)
    return calendar.working_day_calendar(t.subsidiaries.select(F.col("ISO_COUNTRY_CODE").alias("country")),
                                         t.holidays, start, end)


def due_for_refresh(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Subsidiaries whose refresh wave is ``as_of``'s working-day number in their country."""
    t = inputs(spark, source_dir)
    return calendar.due_for_refresh(t.subsidiaries, t.holidays, as_of).select(
        "subsidiaryCode", "ISO_COUNTRY_CODE", "REFRESH_WAVE", "working_day")


def refresh_schedule(spark: SparkSession, source_dir: str, month: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """The date in ``month`` on which each subsidiary's refresh wave falls in its country.

    A wave is a working-day number, so the refresh date is the wave-th working
    day of the month in the subsidiary's country (NULL without a country).
    """
    return refresh_dates(inputs(spark, source_dir), month)


def refresh_dates(t, month: dt.date) -> DataFrame:
    """Each subsidiary of the tables ``t`` with its ``refresh_date`` in ``month``."""
    first = month.replace(day=1)
    last = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    cal = (calendar.working_day_calendar(t.subsidiaries.select(F.col("ISO_COUNTRY_CODE").alias("country")),
                                         t.holidays, first, last)
           .where(F.col("is_working"))
           .select(F.col("country").alias("__c"), F.col("working_day").alias("__wd"),
                   F.col("date").alias("refresh_date")))
    subs = t.subsidiaries.select("subsidiaryCode", "ISO_COUNTRY_CODE", "REFRESH_WAVE")
    return (subs.join(cal, (F.col("ISO_COUNTRY_CODE") == F.col("__c")) & (F.col("REFRESH_WAVE") == F.col("__wd")),
                      "left")
            .select("subsidiaryCode", "ISO_COUNTRY_CODE", "REFRESH_WAVE", "refresh_date"))


def previous_month_end(as_of: dt.date) -> dt.date:
    """The last day of the month before ``as_of``: the period a refresh expects."""
    return as_of.replace(day=1) - dt.timedelta(days=1)


def newest_periods(t) -> DataFrame:
    """Per subsidiary code: newest automated period, newest manual period (non-NULL campaign)."""
    auto = (t.fleet_auto.groupBy(F.col("CD_COMPANY").alias("__sub"))
            .agg(F.max("DATE_FROM").alias("__auto")))
    manual = (t.fleet_manual.where(F.col("CAMPAIGN").isNotNull())
              .groupBy(F.col("CD_COMPANY").alias("__sub"))
              .agg(F.max("DATE_SNAPSHOT").alias("__manual")))
    return auto.join(manual, "__sub", "full").where(F.col("__sub").isNotNull())


def freshness_by_subsidiary(t, as_of: dt.date, periods: DataFrame | None = None) -> DataFrame:
    """Every subsidiary with its newest period, the feed that reaches it and its freshness.

    ``periods`` is the result of :func:`newest_periods`, if it is there already.
    """
    expected = previous_month_end(as_of)
    periods = newest_periods(t) if periods is None else periods
    subs = t.subsidiaries.join(periods, F.col("subsidiaryCode") == F.col("__sub"), "left")
    newest = F.greatest("__auto", "__manual")
    return subs.select(
        "*", newest.alias("newest_period"),
        F.when(F.col("__auto").isNotNull() & (F.col("__auto") == newest), "FLEET")
         .when(newest.isNotNull(), "FLEET_CSV").alias("source"),
        F.when(newest.isNull(), "missing").when(newest >= F.lit(expected), "fresh")
         .otherwise("stale").alias("freshness"))


def source_freshness(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each subsidiary's newest fleet report rated fresh, stale or missing before the refresh."""
    t = inputs(spark, source_dir)
    return freshness_by_subsidiary(t, as_of).select("subsidiaryCode", "newest_period", "source",
                                                    "freshness")


def refresh_status(t, as_of: dt.date, periods: DataFrame | None = None) -> DataFrame:
    """Per subsidiary: wave, working day, period, status (refreshed/skipped/failed), reason, rows."""
    fresh = freshness_by_subsidiary(t, as_of, periods)
    day = calendar.working_day_on(fresh, t.holidays, as_of)
    due = F.coalesce(F.col("working_day") == F.col("REFRESH_WAVE"), F.lit(False))
    status = (F.when(~due, "skipped").when(F.col("freshness") == "fresh", "refreshed")
               .otherwise("failed"))
    reason = (F.when(~due, "not due").when(F.col("freshness") == "fresh", F.lit(None))
               .otherwise(F.col("freshness")))
    return day.select("subsidiaryCode", F.col("REFRESH_WAVE").alias("wave"), "working_day",
                      F.col("newest_period").alias("period"), "source", status.alias("status"),
                      reason.alias("reason"))


def refresh_report(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Alert rows for due subsidiaries whose report is stale or missing, each with a JSON message."""
    t = inputs(spark, source_dir)
    failed = refresh_status(t, as_of).where(F.col("status") == "failed")
    msg = F.to_json(F.struct(F.col("subsidiaryCode").alias("subsidiary"), "wave", "reason"))
    return failed.select("subsidiaryCode", "reason", msg.alias("alert_json"))


def refreshed_rows(t, status: DataFrame) -> DataFrame:
    """Fleet rows of refreshed subsidiaries at their period: automated rows, plus manual rows
    (non-NULL campaign) conformed to the automated layout, each with its feed in ``SOURCE_TABLE``."""
    ok = status.where(F.col("status") == "refreshed").select(
        F.col("subsidiaryCode").alias("__sub"), F.col("period").alias("__period"))
    auto = t.fleet_auto.join(ok, (F.col("CD_COMPANY") == F.col("__sub"))
                             & (F.col("DATE_FROM") == F.col("__period")), "left_semi")
    manual = (t.fleet_manual.where(F.col("CAMPAIGN").isNotNull())
              .join(ok, (F.col("CD_COMPANY") == F.col("__sub"))
                    & (F.col("DATE_SNAPSHOT") == F.col("__period")), "left_semi")
              .withColumns({"DATE_FROM": F.col("DATE_SNAPSHOT"),
                            "KEY_CONTRACT": X.composite_key("CD_COMPANY", "CD_CONTRACT"),
                            "FUNDED_FLEET": X.funded_flag("HOLDING_CONTRACT_TYPE")}))
    return (auto.withColumn("SOURCE_TABLE", F.lit("FLEET"))
            .unionByName(conform_columns(manual, t.fleet_auto.schema).withColumn("SOURCE_TABLE", F.lit("FLEET_CSV"))))


def stored_refreshed_rows(current: DataFrame, status: DataFrame) -> DataFrame:
    """The rows of refreshed subsidiaries in the current fleet table, read from their partitions alone."""
    ok = status.where(F.col("status") == "refreshed").select(F.col("subsidiaryCode").alias("__sub"))
    # Partition folders hold an empty code as NULL.
    return (current.withColumn("CD_COMPANY", F.coalesce("CD_COMPANY", F.lit("")))
            .join(ok, F.col("CD_COMPANY") == F.col("__sub"), "left_semi"))


def monthly_refresh(spark: SparkSession, t, as_of: dt.date, current_table: str,
                    snapshot_table: str, publish_table: str, status_path: str,
                    jdbc_url: str | None = None, policy=None, periods: DataFrame | None = None) -> DataFrame:
    """Run the refresh on ``as_of`` and return the per-subsidiary status.

    1. Rows of refreshed subsidiaries replace their partitions of
       ``current_table`` (partitioned by subsidiary); others stay as they were.
    2. The refreshed period is loaded into ``snapshot_table`` (current,
       previous and two-month-old periods are kept).
    3. A masked copy of the whole current table is published: through JDBC when
       ``jdbc_url`` is given, else as a Parquet table at ``publish_table``.
    4. Refreshed rows that break a rule are counted per subsidiary and rule in
       the alert table of the day, ``<status_path>_violations/as_of=<day>``.
    5. The status is written as one JSON document to ``status_path``.

    Rerunning on the same day rewrites the same partitions with the same rows.
    The status (one row per subsidiary) is computed once and written next to
    the JSON document, one folder per refresh day; every later step reads it
    from there. The rules are checked on the rows as stored in ``current_table``,
    so the reports are not searched for them again. Who refreshes several days
    from the same reports can pass their :func:`newest_periods` as ``periods``.
    """
    status_table = f"{status_path}_by_day/as_of={as_of.isoformat()}"
    sinks.overwrite_table(refresh_status(t, as_of, periods), status_table)
    status = spark.read.parquet(status_table)
    expected = previous_month_end(as_of)
    # No older period is refreshed; saying so lets the scans of the reports skip older files and row groups.
    rows = refreshed_rows(t, status.where(F.col("period") >= F.lit(expected)))
    sinks.refresh_partitions(rows, current_table, ["CD_COMPANY"])

    current = spark.read.schema(rows.schema).parquet(current_table).select(*rows.columns)
    incoming = current.where(F.col("DATE_FROM") == F.lit(expected))
    load_snapshot(spark, incoming, snapshot_table, expected)

    policy = policy or masking.default_policy()
    if jdbc_url:
        sinks.publish_jdbc(current, jdbc_url, "fleet_current", policy)
    else:
        sinks.overwrite_table(masking.mask_columns(current, policy), publish_table)
    violations = validate_rows(stored_refreshed_rows(current, status), FLEET_RULES, "CD_COMPANY",
                               unique_key=["CD_COMPANY", "CD_CONTRACT"])
    sinks.overwrite_table(violations, f"{status_path}_violations/as_of={as_of.isoformat()}")

    doc = status.select(F.to_json(F.struct("subsidiaryCode", "wave", "working_day",
                                           F.col("period").cast("string").alias("period"),
                                           "status", "reason")).alias("value"))
    payload = doc.agg(F.concat(F.lit('{"as_of":"' + as_of.isoformat() + '","subsidiaries":['),
                               F.concat_ws(",", F.sort_array(F.collect_list("value"))),
                               F.lit("]}")).alias("value"))
    payload.coalesce(1).write.mode("overwrite").text(status_path)
    log.info("monthly refresh %s: status written to %s", as_of, status_path)
    return status


def monthly_fleet_refresh(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The December refresh: each subsidiary's wave, working day, period, outcome and rows loaded."""
    t = inputs(spark, source_dir)
    base = table_path(spark, "monthly_refresh", source_dir)
    status = monthly_refresh(spark, t, as_of, current_table=f"{base}/fleet_current",
                             snapshot_table=f"{base}/fleet_snapshots",
                             publish_table=f"{base}/fleet_current_masked",
                             status_path=f"{base}/status_json")
    counts = (spark.read.parquet(f"{base}/fleet_current")
              .groupBy(F.col("CD_COMPANY").alias("__sub"), F.col("DATE_FROM").alias("__p"))
              .agg(F.count(F.lit(1)).alias("__rows")))
    joined = status.join(counts, (F.col("subsidiaryCode") == F.col("__sub"))
                         & (F.col("period") == F.col("__p")), "left")
    rows = F.when(F.col("status") == "refreshed", F.coalesce("__rows", F.lit(0))).otherwise(0)
    return joined.select("subsidiaryCode", "wave", "working_day", "period", "status", "reason",
                         rows.cast("bigint").alias("rows"))


PUBLISHED_INPUTS = ("fleet_auto", "fleet_manual", "subsidiaries", "holidays")


def published_fleet_table(spark: SparkSession, source_dir: str, month: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """The fleet table as published after all refresh waves of ``month``, masked.

    It starts with the reports of two months before. On each day on which a wave falls in some country the
    refresh runs as it would then, so a subsidiary without a new report, or never due, keeps its old rows.
    """
    name = "published_fleet"
    base = table_path(spark, name, source_dir)
    t = register_tables(spark, source_dir, f"{name}_{hashlib.sha1(source_dir.encode()).hexdigest()[:12]}",
                        PUBLISHED_INPUTS, f"{base}/catalog")
    before = previous_month_end(previous_month_end(month))
    start = t.subsidiaries.select("subsidiaryCode", F.lit("refreshed").alias("status"), F.lit(before).alias("period"))
    current, published = f"{base}/fleet_current", f"{base}/fleet_current_masked"
    sinks.overwrite_table(refreshed_rows(t, start), current, partition_by=["CD_COMPANY"])
    waves = refresh_dates(t, month).where(F.col("refresh_date").isNotNull()).select("refresh_date").distinct()
    days = sorted(row[0] for row in waves.collect())  # days of one month
    if not days:  # else each refresh publishes the table
        sinks.overwrite_table(masking.mask_columns(spark.read.parquet(current), masking.default_policy()), published)
    sinks.overwrite_table(newest_periods(t), f"{base}/newest_periods")
    periods = spark.read.parquet(f"{base}/newest_periods")
    for day in days:
        monthly_refresh(spark, t, day, current_table=current, snapshot_table=f"{base}/fleet_snapshots",
                        publish_table=published, status_path=f"{base}/status_json", periods=periods)
    return spark.read.parquet(published).select(
        "SOURCE_TABLE", "CD_COMPANY", "CD_CONTRACT", "KEY_CONTRACT", F.col("DATE_FROM").alias("SNAPSHOT_PERIOD"),
        "FUNDED_FLEET", "ACCOUNT_NAME", "CD_PLATE")


def monthly_refresh_rerun(spark: SparkSession, source_dir: str,
                          days=(AS_OF, AS_OF, AS_OF + dt.timedelta(days=1))) -> DataFrame:
    """The refresh run on each of ``days`` from an empty fleet table, to show what a rerun and the next day change.

    Per run and subsidiary: its outcome, and its rows in the current and the
    published fleet table after the run.
    """
    t = inputs(spark, source_dir)
    base = f"{table_path(spark, 'monthly_refresh_rerun', source_dir)}-{uuid.uuid4()}"
    tables = {"current_rows": f"{base}/fleet_current", "published_rows": f"{base}/fleet_current_masked"}
    for run, day in enumerate(days, 1):
        outcome = monthly_refresh(spark, t, day, current_table=tables["current_rows"],
                                  snapshot_table=f"{base}/fleet_snapshots",
                                  publish_table=tables["published_rows"], status_path=f"{base}/status_json")
        for name, table in tables.items():
            counts = (sinks.stored_rows(spark, table, t.fleet_auto.schema)
                      .groupBy(F.col("CD_COMPANY").alias("subsidiaryCode")).agg(F.count(F.lit(1)).alias(name)))
            outcome = outcome.join(counts, "subsidiaryCode", "left")
        sinks.overwrite_table(outcome.select(
            F.lit(day).alias("run_date"), "subsidiaryCode", "status",
            *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in tables]), f"{base}/runs/run={run}")
    return spark.read.parquet(f"{base}/runs").select("run", "run_date", "subsidiaryCode", "status", *tables)


# Rules every automated fleet row must satisfy (SQL predicates; unknown = violation).
FLEET_RULES = {
    "contract_present": "CD_CONTRACT IS NOT NULL",
    "key_consistent": "KEY_CONTRACT = CD_COMPANY || '_' || CD_CONTRACT",
    "return_after_start": "CD_DAY_RETURN > CD_DAY_START",
    "price_positive": "AVG_PRICE_VEHICLE > 0",
}


def quality_violations(spark: SparkSession, source_dir: str, period: dt.date = PERIOD) -> DataFrame:
    """Rule violations per subsidiary in the automated report of ``period``, duplicate keys included."""
    t = inputs(spark, source_dir)
    return validate_rows(fleet_period(t, period), FLEET_RULES, "CD_COMPANY",
                         unique_key=["CD_COMPANY", "CD_CONTRACT"])


def master_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each subsidiary's newest automated period in one table, with hub and country attached."""
    t = inputs(spark, source_dir)
    fleet = t.fleet_auto.where(F.col("CD_COMPANY").isNotNull() & F.col("DATE_FROM").isNotNull())
    newest = fleet.groupBy(F.col("CD_COMPANY").alias("__sub")).agg(F.max("DATE_FROM").alias("__p"))
    rows = fleet.join(newest, (F.col("CD_COMPANY") == F.col("__sub"))
                      & (F.col("DATE_FROM") == F.col("__p")), "left_semi")
    subs = t.subsidiaries.select(F.col("subsidiaryCode").alias("__s"), "HUBCODE", "ISO_COUNTRY_CODE")
    return (rows.join(subs, F.col("CD_COMPANY") == F.col("__s"), "left")
            .select("CD_COMPANY", "CD_CONTRACT", "KEY_CONTRACT", "DATE_FROM",
                    F.col("HUBCODE").alias("HUB_NAME"),
                    F.col("ISO_COUNTRY_CODE").alias("COUNTRY_CODE_ISO"), "AVG_PRICE_VEHICLE"))


EXPORT_PERIODS = (dt.date(2025, 9, 30), dt.date(2025, 10, 31), dt.date(2025, 11, 30))


def dataset_export(spark: SparkSession, source_dir: str, periods=EXPORT_PERIODS,
                   fmt: str = "parquet") -> DataFrame:
    """Export the retained fleet periods as files partitioned by period and subsidiary; read back."""
    t = inputs(spark, source_dir)
    rows = t.fleet_auto.where(F.col("DATE_FROM").isin(*periods))
    dest = table_path(spark, "fleet_export", source_dir)
    sinks.export_dataset(rows, dest, fmt, partition_by=["DATE_FROM", "CD_COMPANY"])
    return (spark.read.format(fmt).schema(t.fleet_auto.schema).load(dest)
            .select(*t.fleet_auto.columns))


# Masking policy of the used-car sales extract.
USED_SALES_POLICY = {
    "ACCOUNTNAME_NVA": masking.constant("MASKED"),
    "CUSTOMER_ID": masking.token(),
    "CD_PLATE": masking.keep_last(3),
}


def mask_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The used-car sales feed with customer and plate identifiers masked by column policy."""
    t = inputs(spark, source_dir)
    return masking.mask_columns(t.used_car_sales, USED_SALES_POLICY).select(
        "CD_COMPANY", "CD_CONTRACT", "ACCOUNTNAME_NVA", "CUSTOMER_ID", "CD_PLATE",
        "USED_CAR_SALE_AMOUNT")


# Masking policy of the published fleet snapshot.
FLEET_PUBLICATION_POLICY = {
    "ACCOUNT_NAME": masking.constant("MASKED"),
    "THA_NORMALIZED_NAME": masking.token(),
    "VIN": masking.token(),
    "CD_PLATE": masking.token(),
}

JDBC_URL_CONF = "fleetmart.publish.jdbc.url"


def masked_table_publication(spark: SparkSession, source_dir: str,
                             period: dt.date = PERIOD) -> DataFrame:
    """Publish the fleet snapshot of ``period`` with customer and vehicle identifiers masked.

    The SQL database is named by the session setting ``fleetmart.publish.jdbc.url``
    (the table is replaced as a whole). Without it the masked table is written
    as Parquet under the shared folder, exactly as it would be sent. Returns
    the published rows.
    """
    t = inputs(spark, source_dir)
    rows = fleet_period(t, period)
    url = spark.conf.get(JDBC_URL_CONF, None)
    if url:
        masked = sinks.publish_jdbc(rows, url, "fleet_snapshot_masked", FLEET_PUBLICATION_POLICY)
        return (spark.read.format("jdbc").option("url", url)
                .option("dbtable", "fleet_snapshot_masked").load()
                .select(*masked.columns))
    dest = table_path(spark, "fleet_snapshot_masked", source_dir)
    sinks.overwrite_table(masking.mask_columns(rows, FLEET_PUBLICATION_POLICY), dest)
    return spark.read.parquet(dest)


SNAPSHOTS_KEPT = 3


def month_number(period: dt.date) -> int:
    return period.year * 12 + period.month


def load_snapshot(spark: SparkSession, incoming: DataFrame, table: str, period: dt.date,
                  keep: int = SNAPSHOTS_KEPT, period_col: str = "DATE_FROM") -> DataFrame:
    """Load the rows of ``period`` into the snapshot table and return the table.

    The table has ``keep`` slots, used in turn by successive months, and each
    slot is partitioned by period. So a load replaces an earlier load of its
    period or the month that has now expired, also when it has no rows. Slots
    that still hold an older month, because months were skipped, are emptied.
    A period that is itself ``keep`` or more months older than the newest one
    is not loaded.
    """
    rows = incoming.where(F.col(period_col) == F.lit(period))
    stored = sinks.stored_rows(spark, table, incoming.schema, "slot")
    held = {} if stored is None else dict(stored.select("slot", period_col).distinct().collect())
    oldest = month_number(max([period, *held.values()])) - keep + 1
    slots = {slot: rows.limit(0) for slot, month in held.items() if month_number(month) < oldest}
    if month_number(period) >= oldest:
        slots[month_number(period) % keep] = rows
    for slot, content in slots.items():
        sinks.overwrite_table(content, f"{table}/slot={slot}", partition_by=[period_col], gather=False)  # one period
    return sinks.stored_rows(spark, table, incoming.schema).select(*incoming.columns)


def snapshot_retention(spark: SparkSession, source_dir: str, newest: dt.date = PERIOD) -> DataFrame:
    """Load the automated fleet month by month into the snapshot table, then reload the newest.

    The result keeps the current, previous and two-month-old periods, each
    row once per source row, labelled with its age in months.
    """
    t = inputs(spark, source_dir)
    fleet = t.fleet_auto
    periods = [r[0] for r in fleet.where(F.col("DATE_FROM").isNotNull())
               .select("DATE_FROM").distinct().orderBy("DATE_FROM").collect()]
    table = table_path(spark, "fleet_snapshots", source_dir)
    current = None
    for p in periods + [newest]:
        current = load_snapshot(spark, fleet, table, p)
    latest = current.agg(F.max("DATE_FROM")).scalar()
    aged = current.withColumn("snapshot_age", X.months_between_ends(latest, "DATE_FROM"))
    return aged.select("CD_COMPANY", "CD_CONTRACT", "KEY_CONTRACT", "DATE_FROM", "snapshot_age",
                       "AVG_PRICE_VEHICLE")


def status_document(spark: SparkSession, status_path: str) -> dict:
    """Read back the JSON status document written by :func:`monthly_refresh`."""
    text = spark.read.text(status_path).first()[0]
    return json.loads(text)
