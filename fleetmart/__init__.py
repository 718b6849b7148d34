"""fleetmart: a Spark-native vehicle-lease contract mart and its monthly refresh.

The package turns differently shaped lease feeds (automated and manual fleet
reports, orders, used-car sales) plus contract and vehicle masters, accounting
and mileage histories, exchange rates and a subsidiary dimension into one wide
contract table, and runs the monthly refresh around it: working-day calendars,
freshness and quality checks, partition refreshes, snapshot retention, column
masking and publication.

Modules:

* ``sources``   - declared input schemas, table readers and writers (sinks).
* ``functions`` - ``Column`` builders for derived values and masking.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (lookups, windows,
  schema conformance, feeds, enrichment, currency, calendar, quality, history,
  sketches, models).
* ``plans``     - end-to-end jobs over a folder of input tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
