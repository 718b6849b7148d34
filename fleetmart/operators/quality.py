"""Data-quality checks: rule violations per group, duplicate keys, quarantine split.

Rules are named SQL predicates that must be true; an unknown (NULL) result is
a violation. Counting is a two-level aggregation - per (group, key), then per
group - so a hot group or a hot key is combined map-side and never gathered
into one task, and key uniqueness needs no join back to the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.operators.schema import ident

UNIQUE_RULE = "key_unique"


def validate_rows(df: DataFrame, rules: Mapping[str, str], by: str,
                  unique_key: Sequence[str] = (), unique_rule: str = UNIQUE_RULE) -> DataFrame:
    """Violation counts per (``by`` value, rule): columns ``by``, ``rule``, ``rows``, ``violations``.

    ``rules`` maps a rule name to a SQL predicate. With ``unique_key``, the
    rule ``unique_rule`` flags every row whose key occurs in another row (a key
    with a NULL part cannot be shown unique and is a violation). Every group
    gets a row for every rule, NULL ``by`` values forming a group.
    """
    names = list(rules)
    flags = {f"__v{i}": F.expr(f"NOT coalesce({cond}, false)").cast("int")
             for i, cond in enumerate(rules.values())}
    base = df.withColumns(flags)
    key = list(unique_key) or [by]
    per_key = base.groupBy(by, *[k for k in key if k != by]).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(c).alias(c) for c in flags])
    aggs = [F.sum("__n").alias("rows")] + [F.sum(c).alias(c) for c in flags]
    if unique_key:
        null_part = " OR ".join(f"{ident(k)} IS NULL" for k in unique_key)
        dup = F.when(F.expr(null_part) | (F.col("__n") >= 2), F.col("__n")).otherwise(0)
        aggs.append(F.sum(dup).alias("__vu"))
        names.append(unique_rule)
    per_group = per_key.groupBy(by).agg(*aggs)
    cols = list(flags) + (["__vu"] if unique_key else [])
    pairs = ", ".join(f"'{n}', CAST({c} AS BIGINT)" for n, c in zip(names, cols))
    return per_group.selectExpr(ident(by), "CAST(rows AS BIGINT) AS rows",
                                f"stack({len(cols)}, {pairs}) AS (rule, violations)") \
        .select(by, "rule", "rows", "violations")
