"""History operators: change history and period comparison.

All of them are joins, aggregates and windows over (subsidiary, contract)
keys or over periods; none collects rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def change_versions(df: DataFrame, keys: Sequence[str], period: str,
                    tracked: Sequence[str]) -> DataFrame:
    """Slowly changing history: one row per run of unchanged ``tracked`` values per key.

    Input rows are deduplicated; keys with two different tracked tuples in one
    period are left out (their history is ambiguous). Runs are maximal
    sequences of consecutive reported periods with equal values (NULL equals
    NULL; a missing period does not break a run). Output: keys, ``version``
    (1, 2, ... in time order), ``valid_from``, ``valid_to``, the tracked
    values and ``is_current`` for the run holding the key's latest period.
    Windows are per key, so no partition is larger than one key's history.
    """
    keys, tracked = list(keys), list(tracked)
    rows = df.select(*keys, period, *tracked).distinct()
    ambiguous = (rows.groupBy(*keys, period).count().where(F.col("count") > 1)
                 .select(*keys).distinct())
    rows = rows.join(ambiguous, keys, "left_anti")
    w = Window.partitionBy(*keys).orderBy(period)
    values = F.struct(*tracked)
    changed = ~F.coalesce(values.eqNullSafe(F.lag(values).over(w)), F.lit(False))
    runs = (rows.withColumn("version", F.sum(changed.cast("int")).over(w).cast("int"))
            .withColumn("__last", F.max(period).over(Window.partitionBy(*keys))))
    return (runs.groupBy(*keys, "version")
            .agg(F.min(period).alias("valid_from"), F.max(period).alias("valid_to"),
                 *[F.first(c, ignorenulls=False).alias(c) for c in tracked],
                 F.max(F.col(period) == F.col("__last")).alias("is_current")))


def compare_periods(old: DataFrame, new: DataFrame, keys: Sequence[str],
                    measures: Sequence[str], deltas: dict[str, str]) -> DataFrame:
    """Classify each key as added, removed, changed, unchanged or ambiguous between two snapshots.

    Each side is deduplicated over all its columns and reduced to one row per
    key first (a key with two distinct rows on a side is ``ambiguous``, even if
    they differ outside the measures), then the sides are full outer joined on
    the keys. ``deltas`` maps an output name to a measure; it is new minus old
    when both sides give values and the key is not ambiguous.
    """
    keys, measures = list(keys), list(measures)

    def side(df: DataFrame, tag: str) -> DataFrame:
        d = df.distinct()
        return d.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"__n_{tag}"),
            *[F.min(m).alias(f"{m}__{tag}") for m in measures])

    j = side(old, "old").join(side(new, "new"), keys, "full")
    differs = None
    for m in measures:
        d = ~F.col(f"{m}__old").eqNullSafe(F.col(f"{m}__new"))
        differs = d if differs is None else differs | d
    ambiguous = (F.col("__n_old") > 1) | (F.col("__n_new") > 1)
    change = (F.when(ambiguous, "ambiguous")
               .when(F.col("__n_old").isNull(), "added")
               .when(F.col("__n_new").isNull(), "removed")
               .when(differs, "changed").otherwise("unchanged"))
    out = [*keys, change.alias("change")]
    for name, m in deltas.items():
        out.append(F.when(~F.coalesce(ambiguous, F.lit(False)),
                          F.col(f"{m}__new") - F.col(f"{m}__old")).alias(name))
    return j.select(*out)
