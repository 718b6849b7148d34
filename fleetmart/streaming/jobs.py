"""Incremental jobs on Structured Streaming: fleet ingest, mileage averages, latest accounting, missing reports.

Files arriving in a folder are read as a stream with the table's declared
schema. Each micro-batch is handled in ``foreachBatch`` and written so that a
replayed batch (after a failure between writing and committing it) replaces
its own output instead of adding to it:

* aggregates are kept as per-batch partial aggregates (``batch_id=<n>``
  partitions, written with dynamic partition overwrite); the result merges
  them on read, so the job is append-only and exactly-once;
* the latest-row and mileage tables are merged by key, a hash of the key at a time; taking
  the newest row per key is idempotent, so a replay yields the same table;
* alerts are stored by deadline, and a deadline that has alerts is not judged again.

Progress is checkpointed under the shared folder; a restart resumes after the
last committed batch. ``trigger(availableNow=True)`` processes what has
arrived and stops, which suits a scheduled run; a continuously running
deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.operators.enrich import latest_accounting as newest_accounting_rows
from fleetmart.plans.common import inputs
from fleetmart.session import table_path
from fleetmart.sources.schemas import TABLE_SCHEMAS
from fleetmart.sources.sinks import merge_by_key, refresh_partitions, stored_rows

BATCH_COL = "batch_id"


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving in ``folder`` with the declared schema.

    The table may be files named after it or a folder of part files. A batch
    takes all files that have arrived, or ``max_files`` of them.
    """
    reader = spark.readStream.schema(" ".join(TABLE_SCHEMAS[table].split()))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{table}*.parquet")


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output as partition ``batch_id``; a replay replaces it."""
    (df.withColumn(BATCH_COL, F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(path))


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything that has arrived, then stop."""
    query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


FLEET_VALID = "CD_COMPANY IS NOT NULL AND CD_CONTRACT IS NOT NULL AND DATE_FROM IS NOT NULL"


def ingest_fleet(spark: SparkSession, stream: DataFrame, base: str) -> DataFrame:
    """Validate streamed fleet rows, quarantine invalid ones, keep per-contract partial counts.

    Returns the per-(subsidiary, period) result merged from the partials:
    ``rows`` (repeats kept) and ``contracts`` (distinct contracts).
    """
    partials, quarantine = f"{base}/partials", f"{base}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("__valid", F.coalesce(F.expr(FLEET_VALID), F.lit(False))).persist()
        try:
            write_batch_partition(batch.where(~F.col("__valid")).drop("__valid"), quarantine, batch_id)
            counts = (batch.where(F.col("__valid"))
                      .groupBy("CD_COMPANY", "DATE_FROM", "CD_CONTRACT")
                      .agg(F.count(F.lit(1)).alias("rows")))
            write_batch_partition(counts, partials, batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(stream, handle, f"{base}/_checkpoint")
    return (spark.read.parquet(partials)
            .groupBy("CD_COMPANY", "DATE_FROM")
            .agg(F.sum("rows").alias("rows"), F.countDistinct("CD_CONTRACT").alias("contracts")))


def stream_fleet_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Automated fleet files ingested as a stream: per-subsidiary period counts of valid rows."""
    base = table_path(spark, "stream_fleet_ingest", source_dir)
    return ingest_fleet(spark, read_stream(spark, source_dir, "fleet_auto"), base)


MILEAGE_KEYS = ["subsidiaryCode", "vehicleDelivery_contractCode", "vehicleDelivery_vehicleCode"]


def maintain_mileage_averages(spark: SparkSession, stream: DataFrame, base: str) -> DataFrame:
    """Mean recorded mileage per (subsidiary, contract, vehicle) over every reading seen.

    The sums are kept as streaming state. Each batch merges the keys that it changed
    into the table ``<base>/averages``; earlier readings are not read again.
    """
    averages, km = f"{base}/averages", "vehicleDelivery_vehicleMileageCurrent"
    means = stream.groupBy(*MILEAGE_KEYS).agg(
        F.try_divide(F.sum(km).cast("double"), F.count(km)).alias("ACT_TOTAL_KM"))

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*MILEAGE_KEYS).agg(F.max_by("ACT_TOTAL_KM", "incoming").alias("ACT_TOTAL_KM"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch, averages, MILEAGE_KEYS, newest)

    run_until_caught_up(means, handle, f"{base}/_checkpoint", "update")
    return stored_rows(spark, averages, means.schema).select(*means.columns)


def stream_mileage_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mileage readings as a stream, kept as mean mileage per subsidiary, contract and vehicle."""
    base = table_path(spark, "stream_mileage_averages", source_dir)
    return maintain_mileage_averages(spark, read_stream(spark, source_dir, "mileage_readings"), base)


def upsert_latest_accounting(spark: SparkSession, stream: DataFrame, target: str) -> DataFrame:
    """Keep ``target`` holding each contract's newest accounting row as rows stream in.

    Each batch is merged by key, and of a contract's stored and new rows the
    newest stays, so an older cut-off arriving later never wins.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch, target, ["subsidiaryCode", "contractCode"], newest_accounting_rows)

    run_until_caught_up(stream, handle, os.path.join(target, "_checkpoint"))
    return stored_rows(spark, target, stream.schema).select(*stream.columns)


def stream_latest_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounting rows as a stream, upserted into a table of each contract's newest row."""
    target = table_path(spark, "stream_latest_accounting", source_dir)
    return upsert_latest_accounting(spark, read_stream(spark, source_dir, "lease_accounting"), target)


#: Days after the end of its period by which a report must have arrived.
REPORT_DAYS = 10
REPORT_PERIODS = (dt.date(2025, 8, 31), dt.date(2025, 9, 30), dt.date(2025, 10, 31), dt.date(2025, 11, 30))


def alert_missing_reports(spark: SparkSession, reports: DataFrame, subsidiaries: DataFrame, periods: Sequence[dt.date],
                          today: dt.date, base: str) -> DataFrame:
    """All alerts up to ``today`` for reports that did not arrive in time.

    ``reports`` streams rows of (``subsidiaryCode``, ``period``, ``arrived``). Each subsidiary owes one
    for each of ``periods``. First, all that has come in is read, in any order: the dates in the rows
    say whether a report was in time. Then every deadline before ``today`` is judged, once: its alerts
    are stored together, and stay even if a report turns up later. A failed run can be repeated.

    Only the subsidiaries and periods of reports in time are kept, not a watermark: with one, a file
    that is read after newer ones would count as missing.
    """
    received, alerts = f"{base}/received", f"{base}/alerts"
    deadline = F.date_add("period", REPORT_DAYS)
    in_time = reports.where(F.col("arrived") <= deadline).select("subsidiaryCode", "period")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.distinct(), received, batch_id)

    run_until_caught_up(in_time, handle, f"{base}/_checkpoint")
    owed = (subsidiaries.select("subsidiaryCode", F.explode(F.array(*map(F.lit, periods))).alias("period")).distinct()
            .withColumn("deadline", deadline))
    missing = owed.where(F.col("deadline") < F.lit(today))
    for known, keys in ((stored_rows(spark, received, in_time.schema), ["subsidiaryCode", "period"]),
                        (stored_rows(spark, alerts, owed.schema), ["deadline"])):
        if known is not None:
            missing = missing.join(known, keys, "left_anti")
    refresh_partitions(missing, alerts, ["deadline"])
    return stored_rows(spark, alerts, owed.schema).select("subsidiaryCode", "period", "deadline")


def missing_report_alerts(spark: SparkSession, source_dir: str, periods: Sequence[dt.date] = REPORT_PERIODS,
                          today: dt.date = dt.date(2025, 12, 11)) -> DataFrame:
    """An alert for each monthly fleet report, automated or manual, that a subsidiary did not send by its deadline."""
    automated = read_stream(spark, source_dir, "fleet_auto").select(
        F.col("CD_COMPANY").alias("subsidiaryCode"), F.col("DATE_FROM").alias("period"), F.to_date("DATE_INS").alias("arrived"))
    manual = read_stream(spark, source_dir, "fleet_manual").where("CAMPAIGN IS NOT NULL").select(
        F.col("CD_COMPANY").alias("subsidiaryCode"), F.col("DATE_SNAPSHOT").alias("period"), F.col("DATE_REFRESH").alias("arrived"))
    return alert_missing_reports(spark, automated.union(manual), inputs(spark, source_dir).subsidiaries, periods, today,
                                 table_path(spark, "missing_report_alerts", source_dir))
