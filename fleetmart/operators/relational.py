"""Relational building blocks: lookups, source precedence, latest rows, dedup, unions.

All joins are equi-joins in which NULL keys never match. Nothing here collects
rows to the driver: key lists stay DataFrames and are applied with semi and
anti joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.operators.schema import ident


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def lookup(df: DataFrame, dim: DataFrame, on: Mapping[str, str] | Sequence[str],
           columns: Mapping[str, str | Column], *, fill: Sequence[str] = (), spread_by: str | None = None) -> DataFrame:
    """Left-join ``dim`` and attach ``columns`` (target name -> dim column or expression).

    ``on`` maps left key columns to dim key columns (or lists shared names).
    A target column that already exists on ``df`` is **replaced** by the looked-up
    value, even by NULL on a miss, unless it is listed in ``fill``: then the
    existing value is kept and only NULLs are filled. Repeated dim keys multiply
    rows, as a plain left join does.

    Spark chooses the join: it broadcasts the dim side when its size estimate
    is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution
    re-checks the real size at run time) and shuffles both sides beyond it.

    Rows whose last key is NULL match nothing, yet a shuffle would send them all to one
    task. With ``spread_by``, they are dealt out by that column instead.
    """
    pairs = dict(on) if isinstance(on, Mapping) else {k: k for k in on}
    prefix = "__lk_"
    exprs = {f"{prefix}{name}": src for name, src in columns.items() if not isinstance(src, str)}
    base = dim.withColumns(exprs) if exprs else dim
    right_cols = [f"{ident(r)} AS {prefix}key_{i}" for i, r in enumerate(pairs.values())]
    for name, src in columns.items():
        if isinstance(src, str):
            right_cols.append(f"{ident(src)} AS {ident(prefix + name)}")
        else:
            right_cols.append(ident(prefix + name))
    cond = " AND ".join(f"{ident(left)} = {prefix}key_{i}" for i, left in enumerate(pairs))
    left_rows = df
    if spread_by:
        key, dim_key = list(pairs.items())[-1]
        # 0 on both sides where there is a key, so it changes no match.
        left_rows = df.withColumn(f"{prefix}deal", F.expr(f"if({ident(key)} IS NULL, xxhash64({ident(spread_by)}), 0L)"))
        right_cols.append(f"if({ident(dim_key)} IS NULL, 1L, 0L) AS {prefix}no_key")
        cond += f" AND {prefix}deal = {prefix}no_key"
    right = base.selectExpr(*right_cols)
    joined = left_rows.join(right, F.expr(cond), "left")
    out = []
    existing = set(df.columns)
    for c in df.columns:
        if c in columns:
            v = ident(prefix + c)
            out.append(f"coalesce({ident(c)}, {v}) AS {ident(c)}" if c in fill else f"{v} AS {ident(c)}")
        else:
            out.append(ident(c))
    for name in columns:
        if name not in existing:
            out.append(f"{ident(prefix + name)} AS {ident(name)}")
    return joined.selectExpr(*out)


def current_rows(df: DataFrame, flag: str) -> DataFrame:
    """Keep rows whose boolean ``flag`` is true; false and NULL are dropped."""
    return df.where(F.col(flag))


def exclude_covered_groups(df: DataFrame, preferred: DataFrame, key: str,
                           preferred_key: str | None = None) -> DataFrame:
    """Source precedence: drop every row of ``df`` whose ``key`` appears in ``preferred``.

    Rows with a NULL key are dropped too: they cannot be attributed to a group.
    """
    pk = preferred_key or key
    covered = preferred.where(F.col(pk).isNotNull()).select(F.col(pk).alias("__covered")).distinct()
    return (df.where(F.col(key).isNotNull())
              .join(covered, F.col(key) == F.col("__covered"), "left_anti"))


def latest_batch(df: DataFrame, group: str, batch: str) -> DataFrame:
    """Keep all rows of each group's highest ``batch``; NULL group or batch rows are dropped.

    Implemented as an aggregate plus a join rather than a window over ``group``:
    a window would put a whole (possibly huge) group into one task, while the
    aggregate combines map-side and its result has one row per group.
    """
    clean = df.where(F.col(group).isNotNull() & F.col(batch).isNotNull())
    newest = (clean.groupBy(F.col(group).alias("__g"))
                   .agg(F.max(batch).alias("__b")))
    return (clean.join(newest,
                       (F.col(group) == F.col("__g")) & (F.col(batch) == F.col("__b")), "left_semi"))


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order: str,
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest ``order`` (NULLs lowest), ties by ``tiebreak`` descending.

    A key whose ``order`` values are all NULL still yields a row. Spark trims
    each partition to its top row before the shuffle (window group limit).
    """
    from pyspark.sql import Window

    ordering = [F.col(order).desc_nulls_last()] + [F.col(t).desc_nulls_last() for t in tiebreak]
    w = Window.partitionBy(*_cols(keys)).orderBy(*ordering)
    return (df.withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") == 1).drop("__rn"))


def union_feeds(feeds: Iterable[DataFrame]) -> DataFrame:
    """Stack conformed feeds by name, without deduplication or precedence."""
    feeds = list(feeds)
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def unreported(stock: DataFrame, reported_keys: DataFrame, key: str,
               reported_key: str | None = None) -> DataFrame:
    """Stock rows whose ``key`` is not a reported key; NULL-keyed stock rows survive."""
    rk = reported_key or key
    keys = reported_keys.where(F.col(rk).isNotNull()).select(F.col(rk).alias("__rk")).distinct()
    return stock.join(keys, F.col(key) == F.col("__rk"), "left_anti")
