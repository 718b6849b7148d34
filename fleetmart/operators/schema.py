"""Schema operators: project and rename, tag, conform to a target, cast.

A feed is conformed to the target schema in one projection: target names are
matched case-insensitively, absent columns become typed NULLs, extra columns
are dropped and the target order is restored. Casting is lenient by default
(``try_cast``: an unrepresentable value becomes NULL, never an error).

Wide projections are written as SQL expression strings (``selectExpr``): the
plan is the same as with ``Column`` objects, but building a 180-column
projection costs one call into the JVM per column instead of several.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

ColumnSpec = str | Column


def ident(name: str) -> str:
    """A column name quoted for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def as_struct(schema: StructType | str) -> StructType:
    """Accept a ``StructType`` or a DDL string."""
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(" ".join(schema.split()))


def map_columns(df: DataFrame, mapping: Mapping[str, ColumnSpec]) -> DataFrame:
    """Project and rename: target name -> source column name or expression.

    One source column may feed several targets.
    """
    exprs = {f"__map_{i}": v for i, v in enumerate(mapping.values()) if not isinstance(v, str)}
    base = df.withColumns(exprs) if exprs else df
    out = []
    for i, (k, v) in enumerate(mapping.items()):
        src = v if isinstance(v, str) else f"__map_{i}"
        out.append(f"{ident(src)} AS {ident(k)}")
    return base.selectExpr(*out)


def _cast_sql(src: str, t: DataType, strict: bool) -> str:
    fn = "CAST" if strict else "try_cast"
    return f"{fn}({ident(src)} AS {t.simpleString()})"


def conform_columns(df: DataFrame, target: StructType | str | DataFrame,
                    cast: bool = True, strict: bool = False) -> DataFrame:
    """Conform ``df`` to ``target`` (a schema, DDL string or a table to copy it from).

    Names match case-insensitively; target columns absent from ``df`` become
    typed NULLs; columns not in the target are dropped; the target's names and
    order are used. With ``cast`` every column is cast to its target type.
    """
    schema = target.schema if isinstance(target, DataFrame) else as_struct(target)
    current = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for field in schema.fields:
        src = current.get(field.name.lower())
        name = ident(field.name)
        if src is None:
            out.append(f"CAST(NULL AS {field.dataType.simpleString()}) AS {name}")
        elif cast and src.dataType != field.dataType:
            out.append(f"{_cast_sql(src.name, field.dataType, strict)} AS {name}")
        else:
            out.append(f"{ident(src.name)} AS {name}")
    return df.selectExpr(*out)


def cast_to_schema(df: DataFrame, schema: StructType | str, strict: bool = False) -> DataFrame:
    """Cast every column named in ``schema`` to its type, keeping ``df``'s column order."""
    types = {f.name.lower(): f.dataType for f in as_struct(schema).fields}
    out = []
    for current in df.schema.fields:
        t = types.get(current.name.lower())
        if t is None or t == current.dataType:
            out.append(ident(current.name))
        else:
            out.append(f"{_cast_sql(current.name, t, strict)} AS {ident(current.name)}")
    return df.selectExpr(*out)
