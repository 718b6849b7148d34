"""Properties: row counts under unique-key lookups, disjoint stock keys, idempotent
conformance, and operators against brute-force Python on generated inputs."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetmart.operators import calendar, relational, schema
from fleetmart.plans import enrichment, feeds
from fleetmart.plans.common import fleet_period, inputs
from fleetmart.plans.mart import mart_inputs, reported_contract_keys
from tests.conftest import data_dir

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def test_unique_key_lookups_keep_row_count(spark):
    src = data_dir("sf0.01")
    n = fleet_period(inputs(spark, src)).count()
    for job in (enrichment.enrich_subsidiary, enrichment.enrich_acquisition,
                enrichment.convert_amounts_to_eur, enrichment.overdue_status):
        assert job(spark, src).count() == n, job.__name__


def test_stock_keys_never_reported(spark):
    src = data_dir("odd")
    stock = feeds.stock_gap_fill(spark, src).select("KEY_CONTRACT").where(F.col("KEY_CONTRACT").isNotNull())
    reported = reported_contract_keys(mart_inputs(spark, src))
    assert stock.join(reported, "KEY_CONTRACT").count() == 0


def test_conform_is_idempotent(spark):
    t = inputs(spark, data_dir("odd"))
    once = schema.conform_columns(t.fleet_manual, feeds.CONFORM_TARGET)
    twice = schema.conform_columns(once, feeds.CONFORM_TARGET)
    assert once.schema == twice.schema
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def brute_force_calendar(countries, holidays, start, end):
    out = {}
    day = start.replace(day=1)
    numbers = {}
    while day <= end:
        for c in countries:
            working = day.weekday() < 5 and (c, day) not in holidays
            key = (c, day.year, day.month)
            if working:
                numbers[key] = numbers.get(key, 0) + 1
            if day >= start:
                out[(c, day)] = (working, numbers.get(key) if working else None)
        day += dt.timedelta(days=1)
    return out


@SLOW
@given(st.lists(st.dates(min_value=dt.date(2025, 10, 1), max_value=dt.date(2026, 1, 31)), max_size=25),
       st.dates(min_value=dt.date(2025, 10, 1), max_value=dt.date(2025, 12, 31)),
       st.integers(min_value=0, max_value=40))
def test_calendar_matches_brute_force(spark, holiday_days, start, length):
    countries = ["AA", "BB"]
    end = start + dt.timedelta(days=length)
    hol = [("AA" if i % 2 else "BB", d) for i, d in enumerate(holiday_days)] + [("CC", start)]
    got = calendar.working_day_calendar(
        spark.createDataFrame([(c,) for c in countries] + [(None,)], "country STRING"),
        spark.createDataFrame(hol, "country STRING, holiday DATE") if hol else
        spark.createDataFrame([], "country STRING, holiday DATE"), start, end)
    got = {(r[0], r[1]): (r[2], r[3]) for r in got.collect()}
    assert got == brute_force_calendar(countries, set(hol), start, end)


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]),
                          st.one_of(st.none(), st.dates(min_value=dt.date(2025, 1, 1),
                                                        max_value=dt.date(2025, 3, 31))),
                          st.one_of(st.none(), st.integers(min_value=-5, max_value=5))),
                min_size=1, max_size=30))
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k STRING, d DATE, v INT")
    got = {r[0]: (r[1], r[2]) for r in relational.latest_per_key(df, ["k"], "d", ["v"]).collect()}

    def rank(row):
        _, d, v = row
        return (d is not None, d or dt.date.min, v is not None, v if v is not None else 0)

    expected = {}
    for row in rows:
        if row[0] not in expected or rank(row) > rank(expected[row[0]]):
            expected[row[0]] = row
    assert got == {k: (r[1], r[2]) for k, r in expected.items()}


def brute_force_compare(old, new):
    def side(rows):
        by_key = {}
        for r in set(rows):
            by_key.setdefault(r[0], []).append(r)
        return by_key

    o, n = side(old), side(new)
    out = {}
    for k in set(o) | set(n):
        ro, rn = o.get(k, []), n.get(k, [])
        if len(ro) > 1 or len(rn) > 1:
            out[k] = ("ambiguous", None)
        elif not ro:
            out[k] = ("added", None)
        elif not rn:
            out[k] = ("removed", None)
        else:
            po, pn = ro[0][1], rn[0][1]
            change = "changed" if po != pn else "unchanged"
            out[k] = (change, None if po is None or pn is None else pn - po)
    return out


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["c1", "c2", "c3", "c4"]),
                          st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
                          st.sampled_from(["x", "y"])), max_size=12),
       st.lists(st.tuples(st.sampled_from(["c1", "c2", "c3", "c4"]),
                          st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
                          st.sampled_from(["x", "y"])), max_size=12))
def test_compare_periods_matches_brute_force(spark, old, new):
    from fleetmart.operators import history

    schema_ddl = "k STRING, p BIGINT, other STRING"
    got = history.compare_periods(spark.createDataFrame(old, schema_ddl),
                                  spark.createDataFrame(new, schema_ddl), ["k"], ["p"], {"d": "p"})
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == brute_force_compare(old, new)


def brute_force_versions(rows):
    rows = set(rows)
    by_key = {}
    for k, d, v in rows:
        by_key.setdefault(k, {}).setdefault(d, set()).add(v)
    out = {}
    for k, periods in by_key.items():
        if any(len(vs) > 1 for vs in periods.values()):
            continue
        runs = []
        for d in sorted(periods):
            v = next(iter(periods[d]))
            if runs and runs[-1][2] == v:
                runs[-1][1] = d
            else:
                runs.append([d, d, v])
        last = max(periods)
        for i, (start, end, v) in enumerate(runs, start=1):
            out[(k, i)] = (start, end, v, end == last)
    return out


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]),
                          st.sampled_from([dt.date(2025, 8, 31), dt.date(2025, 9, 30),
                                           dt.date(2025, 10, 31), dt.date(2025, 11, 30)]),
                          st.one_of(st.none(), st.integers(min_value=0, max_value=2))),
                max_size=20))
def test_change_versions_match_brute_force(spark, rows):
    from fleetmart.operators import history

    df = spark.createDataFrame(rows, "k STRING, d DATE, v BIGINT")
    got = history.change_versions(df, ["k"], "d", ["v"]).collect()
    assert {(r["k"], r["version"]): (r["valid_from"], r["valid_to"], r["v"], r["is_current"])
            for r in got} == brute_force_versions(rows)


MONTH_ENDS = [dt.date(2025, 7, 31), dt.date(2025, 8, 31), dt.date(2025, 9, 30),
              dt.date(2025, 10, 31), dt.date(2025, 11, 30)]


def month_index(d):
    return d.year * 12 + d.month


@SLOW
@given(st.lists(st.tuples(st.sampled_from(MONTH_ENDS), st.lists(st.integers(0, 3), max_size=3)),
                min_size=1, max_size=6))
def test_snapshot_retention_matches_brute_force(spark, loads):
    from fleetmart.plans.refresh import load_snapshot

    table, state = f"{tempfile.mkdtemp(prefix='snapshots-')}/t", {}
    for period, values in loads:
        incoming = spark.createDataFrame([(period, v) for v in values], "DATE_FROM DATE, v INT")
        held = load_snapshot(spark, incoming, table, period)
        state[period] = sorted(values)
        newest = max(p for p in state if state[p] or p == period)
        state = {p: vs for p, vs in state.items() if vs and month_index(newest) - month_index(p) < 3}
        got = {}
        for p, v in held.collect():
            got.setdefault(p, []).append(v)
        assert {p: sorted(vs) for p, vs in got.items()} == state


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["A", "B"])),
                          st.one_of(st.none(), st.sampled_from(["1", "2", "3"])),
                          st.one_of(st.none(), st.integers(min_value=-2, max_value=2))),
                max_size=15))
def test_validate_rows_matches_brute_force(spark, rows):
    from fleetmart.operators import quality

    df = spark.createDataFrame(rows, "g STRING, c STRING, x INT")
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           quality.validate_rows(df, {"positive": "x > 0"}, "g", unique_key=["g", "c"]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == g]
        positive_bad = sum(1 for r in mine if r[2] is None or r[2] <= 0)
        unique_bad = sum(1 for r in mine if r[0] is None or r[1] is None
                         or sum(1 for o in rows if o[0] == r[0] and o[1] == r[1]) > 1)
        expected[(g, "positive")] = (len(mine), positive_bad)
        expected[(g, "key_unique")] = (len(mine), unique_bad)
    assert got == expected


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["A", "B", "C"])),
                          st.one_of(st.none(), st.integers(min_value=1, max_value=12)),
                          st.integers(min_value=0, max_value=3)), max_size=15))
def test_latest_batch_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g STRING, b BIGINT, v INT")
    got = sorted(tuple(r) for r in relational.latest_batch(df, "g", "b").collect())
    top = {}
    for g, b, _ in rows:
        if g is not None and b is not None:
            top[g] = max(top.get(g, b), b)
    expected = sorted(r for r in rows if r[0] is not None and r[1] is not None and r[1] == top[r[0]])
    assert got == expected


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
                          st.one_of(st.none(), st.integers(0, 3))), max_size=8),
       st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "d"])),
                          st.one_of(st.none(), st.integers(10, 13))), max_size=8),
       st.booleans())
def test_lookup_matches_brute_force(spark, left, dim, fill):
    df = spark.createDataFrame(left, "k STRING, v INT")
    d = spark.createDataFrame(dim, "k STRING, w INT")
    def key(r):
        return tuple((x is None, x if x is not None else 0) for x in r)

    got = sorted((tuple(r) for r in relational.lookup(df, d, ["k"], {"v": "w"},
                                                      fill=["v"] if fill else []).collect()), key=key)
    expected = []
    for k, v in left:
        matches = [w for dk, w in dim if k is not None and dk == k]
        if not matches:
            expected.append((k, v if fill else None))
        for w in matches:
            expected.append((k, (v if v is not None else w) if fill else w))
    assert got == sorted(expected, key=key)
