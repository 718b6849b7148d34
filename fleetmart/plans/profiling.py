"""What the fleet reports' own rows say about their quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetmart.operators.dependencies import find_dependencies
from fleetmart.plans.common import PERIOD, fleet_period, inputs
from fleetmart.session import table_path
from fleetmart.sources.sinks import overwrite_table


def column_dependencies(spark: SparkSession, source_dir: str, period: dt.date = PERIOD) -> DataFrame:
    """Columns of the automated fleet report that almost always determine another, such as model and fuel type.

    The rows that break a dependency, likely errors, go to the table
    ``column_dependency_exceptions`` in the shared folder.
    """
    exceptions = table_path(spark, "column_dependency_exceptions", source_dir)  # also names the checkpoint folder
    found, breaking = find_dependencies(fleet_period(inputs(spark, source_dir), period).distinct().checkpoint())
    overwrite_table(breaking, exceptions)
    return found
