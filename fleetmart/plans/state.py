"""State tables kept current by key: subsidiary partitions and per-contract state.

* :func:`refresh_subsidiaries` replaces the partitions of the subsidiaries in
  an incoming batch and leaves every other subsidiary's rows as they are.
* :func:`merge_contract_state` upserts one period's contract rows into a
  per-contract state table: known contracts are updated, new ones inserted,
  none deleted. Merging the same period again leaves the table unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetmart.operators.relational import latest_per_key
from fleetmart.sources.sinks import merge_by_key, refresh_partitions, stored_rows

SUBSIDIARY_COL = "CD_COMPANY"
CONTRACT_KEYS = ["CD_COMPANY", "CD_CONTRACT"]
STATE_VALUES = ["AVG_PRICE_VEHICLE", "HOLDING_CONTRACT_STATUS", "CONTRACTUAL_KM"]


def refresh_subsidiaries(spark: SparkSession, incoming: DataFrame, table: str,
                         schema: StructType) -> DataFrame:
    """Replace the incoming subsidiaries' partitions of ``table``; return the table.

    Only partitions present in ``incoming`` are written (dynamic partition
    overwrite), so untouched subsidiaries cost nothing and a rerun with the
    same input rewrites the same rows. Incoming rows without a subsidiary
    cannot be attributed to a partition and are not loaded.
    """
    refresh_partitions(incoming.where(F.col(SUBSIDIARY_COL).isNotNull()), table, [SUBSIDIARY_COL])
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())


def contract_state_updates(rows: DataFrame, period: dt.date, period_col: str = "DATE_FROM") -> DataFrame:
    """One row per contract of ``period``: its latest-loaded row (greatest insert time).

    Rows with a NULL subsidiary or contract are ignored; exact repeats count once.
    """
    p = (rows.where(F.col(period_col) == F.lit(period))
         .where(F.col("CD_COMPANY").isNotNull() & F.col("CD_CONTRACT").isNotNull())
         .select(*CONTRACT_KEYS, "DATE_INS", *STATE_VALUES).distinct())
    newest = latest_per_key(p, CONTRACT_KEYS, "DATE_INS", STATE_VALUES)
    return newest.select(*CONTRACT_KEYS, F.lit(period).alias("period"), *STATE_VALUES)


def newest_state(rows: DataFrame) -> DataFrame:
    """One state row per contract: the span of periods seen and the values of the last one (new rows win ties)."""
    values = F.max_by(F.struct(*STATE_VALUES), F.struct("last_seen", "incoming")).alias("values")
    return rows.groupBy(*CONTRACT_KEYS).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), values,
    ).select(*CONTRACT_KEYS, "first_seen", "last_seen", "values.*")


def merge_contract_state(spark: SparkSession, table: str, updates: DataFrame,
                         reset: bool = False) -> DataFrame:
    """Upsert ``updates`` (keys, ``period``, values) into the contract state at ``table``.

    A matched contract takes the update's values when the update is at least
    as new as its ``last_seen``; ``first_seen`` / ``last_seen`` widen to cover
    the update's period. ``reset`` starts from an empty state.
    """
    rows = updates.select(*CONTRACT_KEYS, F.col("period").alias("first_seen"),
                          F.col("period").alias("last_seen"), *STATE_VALUES)
    merge_by_key(rows, table, CONTRACT_KEYS, newest_state, start_empty=reset)
    return stored_rows(spark, table, rows.schema).select(*rows.columns)
