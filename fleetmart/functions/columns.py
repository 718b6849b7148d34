"""Derived-column builders.

Every builder returns a native ``Column`` expression, so derived values stay
inside whole-stage code generation. NULL propagates unless a docstring says
otherwise. Arguments accept a column name or a ``Column``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Holding product types that count as funded fleet, compared exactly
# (case and trailing blanks matter).
FUNDED_PRODUCT_TYPES = ("FULL OPERATIONAL LEASING", "FINANCIAL LEASE", "POOL FLEET")


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(d: dt.date | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def composite_key(*parts: ColumnLike, sep: str = "_") -> Column:
    """Join parts with ``sep``; any NULL part makes the key NULL (unlike ``concat_ws``)."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(p))
    return F.concat(*pieces)


def duration_months(days: ColumnLike) -> Column:
    """Days divided by 30, unrounded (1,095 days gives 36.5 months)."""
    return _col(days).cast("double") / F.lit(30.0)


def total_distance(start_km: ColumnLike, contracted_km: ColumnLike) -> Column:
    """Starting odometer plus contracted distance."""
    return _col(start_km) + _col(contracted_km)


def funded_flag(product_type: ColumnLike) -> Column:
    """``Y`` for a funded holding product type, else ``N`` (NULL included)."""
    return F.when(_col(product_type).isin(*FUNDED_PRODUCT_TYPES), F.lit("Y")).otherwise(F.lit("N"))


def previous_month_end(date: ColumnLike) -> Column:
    """Last day of the month before ``date`` (a timestamp is taken at its date)."""
    return F.last_day(F.add_months(F.to_date(_col(date)), -1))


def total_sale(refurbishment: ColumnLike, sale: ColumnLike, reconditioning: ColumnLike) -> Column:
    """Sum of three amounts; NULL if any is NULL."""
    return _col(refurbishment) + _col(sale) + _col(reconditioning)


def days_since(date: ColumnLike, as_of: dt.date | str | Column) -> Column:
    """Days from ``date`` to ``as_of`` as a bigint; negative for future dates."""
    return F.datediff(_date(as_of), F.to_date(_col(date))).cast("bigint")


def effective_estimate(revised: ColumnLike, initial: ColumnLike) -> Column:
    """The revised estimate when positive, else the initial one (NULL, 0 or negative revisions)."""
    r = _col(revised)
    return F.when(r > 0, r).otherwise(_col(initial))


def flag_to_string(flag: ColumnLike) -> Column:
    """Render a boolean flag as text: ``true`` / ``false``."""
    return _col(flag).cast("string")


def overdue_flag(existing: ColumnLike, due: ColumnLike, as_of: dt.date | str | Column) -> Column:
    """Keep a supplied flag, else ``Y`` when the due date is before ``as_of``, else ``N``."""
    derived = F.when(F.to_date(_col(due)) < _date(as_of), F.lit("Y")).otherwise(F.lit("N"))
    return F.coalesce(_col(existing), derived)


def overdue_days(existing: ColumnLike, due: ColumnLike, as_of: dt.date | str | Column) -> Column:
    """Keep supplied days, else days past due floored at 0 (a NULL date gives 0)."""
    derived = F.coalesce(F.greatest(days_since(due, as_of), F.lit(0).cast("bigint")),
                         F.lit(0).cast("bigint"))
    return F.coalesce(_col(existing).cast("bigint"), derived)


def normalize_name(name: ColumnLike) -> Column:
    """Upper-case a dimension label."""
    return F.upper(_col(name))


def months_between_ends(later: ColumnLike, earlier: ColumnLike) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (month ends or any day)."""
    a, b = F.to_date(_col(later)), F.to_date(_col(earlier))
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")
