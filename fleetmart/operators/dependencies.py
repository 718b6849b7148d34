"""Finds columns that almost always determine another, and the rows that break the pattern.

All values are compared as text. Rows where either column is NULL say nothing about a pair.

Counting the values of every two columns together is the costly step, so the
counts of single columns first rule out the pairs that cannot qualify:

* A determinant needs two rows per value on average. Leaving out the rows where
  the dependent is NULL can't help by more than their number.
* With ``d`` determinant values, at most ``d`` dependent values can be kept, so all
  rows but those of the ``d`` commonest are exceptions.

Then one determinant value in eight is looked at: half of them for all pairs, the rest
only for those that are left. If these alone have too many exceptions, so has the pair.
The pairs that are still left are counted in full.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most exceptions, in percent of the rows that don't hold the dependent's commonest value.
MOST_EXCEPTIONS = 5
#: One in so many determinant values is looked at first.
FIRST_LOOK = 8
#: Tables of more rows are not broadcast.
MOST_BROADCAST = 50_000
PAIR = ["determinant", "dependent"]


def _values(rows: DataFrame) -> Column:
    return F.array(*(F.col(f"`{name}`").cast("string") for name in rows.columns))


def possible_pairs(rows: DataFrame) -> dict[tuple[int, int], int]:
    """Places of the (determinant, dependent) columns that the counts of single columns don't rule out.

    With each comes the most rows that may differ from the dependent's commonest value.
    """
    counts = (rows.select(F.posexplode(_values(rows)).alias("column", "value"))
              .groupBy("column", "value").agg(F.count("*").alias("rows")))
    # From here on, one row for each column and number of rows that a value has.
    known = counts.where("value IS NOT NULL").groupBy("column", "rows").agg(F.count("*").alias("values")).checkpoint()
    total = rows.count()
    columns = known.groupBy("column").agg(F.sum("values").alias("values"), F.sum(F.col("rows") * F.col("values")).alias("filled"),
                                          F.max("rows").alias("commonest"))
    commonest_first = Window.partitionBy("column").orderBy(F.desc("rows"))
    ranked = known.select(F.col("column").alias("dependent"), "rows", "values",
                          (F.sum("values").over(commonest_first) - F.col("values")).alias("before"))
    determinants = columns.select(F.col("column").alias("determinant"), F.col("values").alias("d"), F.col("filled").alias("d_filled"))
    dependents = columns.select(F.col("column").alias("dependent"), "filled", (F.col("filled") - F.col("commonest")).alias("varied"))
    # Both sides have one row for each column of the table.
    pairs = determinants.join(F.broadcast(dependents), F.col("determinant") != F.col("dependent")).where(
        (F.col("varied") > 0) & (F.col("d_filled") + total - F.col("filled") >= 2 * F.col("d")))
    kept = F.sum(F.col("rows") * F.greatest(F.lit(0), F.least("values", F.col("d") - F.col("before"))))
    able = (ranked.join(F.broadcast(pairs), "dependent").groupBy(*PAIR, "d_filled", "filled", "varied").agg(kept.alias("kept"))
            .where(100 * (F.col("filled") - (total - F.col("d_filled")) - F.col("kept")) <= MOST_EXCEPTIONS * F.col("varied")))
    return {(a, b): varied for a, b, varied in able.select(*PAIR, "varied").collect()}


def _side_by_side(rows: DataFrame, pairs: Iterable[tuple[int, int]], *keep: Column, where: str = "true") -> DataFrame:
    """Each row once for every pair of columns that it fills, as (determinant, dependent, value, other).

    ``where`` is a condition on the determinant and its value. It is checked before the dependents are set beside them.
    """
    dependents = defaultdict(list)
    for a, b in pairs:
        dependents[a].append(b)
    listed = F.expr("array(" + ", ".join(f"struct({a} AS a, array({', '.join(map(str, b))}) AS b)" for a, b in dependents.items()) + ")")
    return (rows.select(*keep, _values(rows).alias("values")).withColumn("p", F.explode(listed))
            .withColumns({"determinant": F.col("p.a"), "value": F.col("values")[F.col("p.a")]}).where("value IS NOT NULL").where(where)
            .withColumn("dependent", F.explode("p.b")).withColumn("other", F.col("values")[F.col("dependent")]).drop("values", "p")
            .where("other IS NOT NULL"))


def _after_first_look(rows: DataFrame, pairs: dict[tuple[int, int], int]) -> list[tuple[int, int]]:
    """``pairs`` without those that have too many exceptions among a share of the determinant's values.

    Most that go do so after half of the share, and the other half is counted without them.
    """
    exceptions: Counter[tuple[int, int]] = Counter()
    for half in (0, FIRST_LOOK):
        if pairs:
            found = (_side_by_side(rows, pairs, where=f"pmod(xxhash64(value), {2 * FIRST_LOOK}) = {half}")
                     .groupBy(*PAIR, "value", "other").agg(F.count("*").alias("rows"))
                     .groupBy(*PAIR, "value").agg((F.sum("rows") - F.max("rows")).alias("exceptions"))
                     .groupBy(*PAIR).agg(F.sum("exceptions").alias("exceptions")))
            exceptions.update({(a, b): n for a, b, n in found.collect()})
        pairs = {pair: varied for pair, varied in pairs.items() if 100 * exceptions[pair] <= MOST_EXCEPTIONS * varied}
    return list(pairs)


def _breaking_rows(rows: DataFrame, pairs: list[tuple[int, int]], broken: DataFrame, exceptions: int) -> DataFrame:
    """The ``exceptions`` of ``pairs`` with their whole rows; ``broken`` has the determinant values that they hold.

    Only a hash of each row is carried along for every pair. Then the few whole rows are looked up by it.
    """
    small = F.broadcast if exceptions <= MOST_BROADCAST else lambda table: table  # neither table has more rows than that
    row_hash = F.xxhash64(_values(rows)).alias("row_hash")
    found = (_side_by_side(rows, pairs, row_hash).join(small(broken), [*PAIR, "value"])
             .where("other <> expected").distinct())  # repeated rows share a hash
    whole = F.struct(*(F.col(f"`{name}`") for name in rows.columns)).alias("row")
    values = F.array(*(F.col("row").getField(name).cast("string") for name in rows.columns))
    # Other rows may have the same hash by chance.
    return (rows.select(row_hash, whole).join(small(found), "row_hash")
            .where((values[F.col("determinant")] == F.col("value")) & (values[F.col("dependent")] == F.col("other"))))


def find_dependencies(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The dependencies between the columns of ``rows``, and the rows that break them.

    A dependency is reported if its determinant has two rows per value on average and the
    ``exceptions``, the fewest rows to leave out so that each determinant value has one dependent
    value, are at most 5% of ``varied``, the rows that don't hold the dependent's commonest value.

    A row that breaks one comes with the value ``expected`` there, the commonest beside its
    determinant value (the first in order if several are), and whole as ``row``.
    Repeated rows count as often as they occur. An empty table has no dependencies.
    """
    names = F.array(*(F.lit(name) for name in rows.columns))
    pairs = _after_first_look(rows, possible_pairs(rows)) or [(0, 0)]  # a column beside itself is never reported
    once = sorted({(min(p), max(p)) for p in pairs})
    counts = _side_by_side(rows, once).groupBy(*PAIR, "value", "other").agg(F.count("*").alias("rows")).checkpoint()
    swapped = counts.select(F.col("dependent").alias("determinant"), F.col("determinant").alias("dependent"),
                            F.col("other").alias("value"), F.col("value").alias("other"), "rows")
    both = counts.union(swapped).where("determinant <> dependent")
    by_value = both.groupBy(*PAIR, "value").agg(
        F.sum("rows").alias("rows"), F.max("rows").alias("most"),
        F.min(F.struct((-F.col("rows")).alias("rows"), "other"))["other"].alias("expected"))
    commonest = both.groupBy(*PAIR, "other").agg(F.sum("rows").alias("rows")).groupBy(*PAIR).agg(F.max("rows").alias("commonest"))
    found = (by_value.groupBy(*PAIR).agg(F.sum("rows").alias("rows"), F.count("*").alias("determinant_values"),
                                         F.sum(F.col("rows") - F.col("most")).alias("exceptions"))
             .join(commonest, PAIR).withColumn("varied", F.col("rows") - F.col("commonest")).drop("commonest")
             .where(f"rows >= 2 * determinant_values AND varied > 0 AND 100 * exceptions <= {MOST_EXCEPTIONS} * varied")).checkpoint()

    exceptions = {(a, b): n for a, b, n in found.where("exceptions > 0").select(*PAIR, "exceptions").collect()}
    broken = by_value.where("rows > most").join(found.select(*PAIR), PAIR, "left_semi").select(*PAIR, "value", "expected")
    breaking = _breaking_rows(rows, list(exceptions) or [(0, 0)], broken, sum(exceptions.values()))

    def named(df: DataFrame) -> DataFrame:
        return df.withColumns({name: names[F.col(name)] for name in PAIR})

    return named(found), named(breaking.select(*PAIR, "value", "other", "expected", "row"))
