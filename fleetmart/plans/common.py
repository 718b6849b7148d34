"""Shared settings of the jobs: reporting dates and input access.

The monthly cycle this library serves reports month-end periods; the December
refresh runs on its ``AS_OF`` date over the November reports. Every job takes
these as keyword arguments, so another month is a parameter, not a code change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.sources.tables import TableSet

AS_OF = dt.date(2025, 12, 2)
PERIOD = dt.date(2025, 11, 30)
PREVIOUS_PERIOD = dt.date(2025, 10, 31)


def inputs(spark: SparkSession, source_dir: str) -> TableSet:
    """The input tables of ``source_dir``, each read with its declared schema."""
    return TableSet(spark, source_dir)


def fleet_period(tables: TableSet, period: dt.date = PERIOD) -> DataFrame:
    """Automated fleet rows of one reporting period (pushed down to the Parquet scan)."""
    return tables.fleet_auto.where(F.col("DATE_FROM") == F.lit(period))
