"""Edge cases of the operators on small tables built here (NULLs, ties, repeats, boundaries)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetmart.functions import columns as X
from fleetmart.functions import masking
from fleetmart.operators import calendar, currency, enrich, feeds, history, quality, relational, schema
from fleetmart.plans import refresh

D = dt.date


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def test_conform_pads_drops_reorders_case_insensitively(spark):
    df = spark.createDataFrame([("x", "extra")], "b STRING, extra STRING")
    out = schema.conform_columns(df, "A STRING, B STRING")
    assert out.columns == ["A", "B"]
    assert out.collect()[0] == (None, "x")


def test_cast_lenient_and_strict(spark):
    df = spark.createDataFrame([("abc",), ("12",)], "v STRING")
    assert rows(schema.cast_to_schema(df, "v BIGINT")) == [(12,), (None,)]
    with pytest.raises(PySparkException):
        schema.cast_to_schema(df, "v BIGINT", strict=True).collect()


def test_stock_filter_cutoff_year(spark):
    df = spark.createDataFrame([(None,), (D(2020, 12, 31),), (D(2021, 1, 1),)], "t DATE")
    assert rows(feeds.stock_filter(df, "t")) == [(None,)]
    assert rows(feeds.stock_filter(df, "t", cutoff_year=2020)) == [(D(2020, 12, 31),), (None,)]


def test_source_precedence(spark):
    manual = spark.createDataFrame([("A",), ("B",), (None,)], "CD_COMPANY STRING")
    auto = spark.createDataFrame([("A",)], "CD_COMPANY STRING")
    assert rows(relational.exclude_covered_groups(manual, auto, "CD_COMPANY")) == [("B",)]
    none = spark.createDataFrame([], "CD_COMPANY STRING")
    assert rows(relational.exclude_covered_groups(manual, none, "CD_COMPANY")) == [("A",), ("B",)]


def test_latest_batch_keeps_all_rows_of_top_campaign(spark):
    df = spark.createDataFrame(
        [("B", 1, "r1"), ("B", 2, "r2"), ("B", 2, "r2"), ("B", None, "r3"), ("C", 1, "r4"),
         (None, 5, "r5"), ("D", 9, "a"), ("D", 10, "b")], "g STRING, c BIGINT, r STRING")
    out = relational.latest_batch(df, "g", "c")
    assert rows(out) == [("B", 2, "r2"), ("B", 2, "r2"), ("C", 1, "r4"), ("D", 10, "b")]


def test_unreported_keeps_null_keys(spark):
    stock = spark.createDataFrame([("x",), ("y",), (None,)], "k STRING")
    reported = spark.createDataFrame([("x",), (None,)], "k STRING")
    assert rows(relational.unreported(stock, reported, "k")) == [("y",), (None,)]


def test_lookup_replaces_even_with_null_and_fills_only_missing(spark):
    df = spark.createDataFrame([("S", "C1", "V9", "vin1"), ("S", "C2", "V8", None)],
                               "s STRING, c STRING, VEHICLECODE STRING, VIN STRING")
    dim = spark.createDataFrame([("S", "C2", "V2", "vin2")], "s STRING, c STRING, v STRING, vin STRING")
    out = relational.lookup(df, dim, {"s": "s", "c": "c"}, {"VEHICLECODE": "v", "VIN": "vin"}, fill=["VIN"])
    assert rows(out) == [("S", "C1", None, "vin1"), ("S", "C2", "V2", "vin2")]


def test_lookup_multiplies_on_repeated_keys(spark):
    df = spark.createDataFrame([("k",)], "k STRING")
    dim = spark.createDataFrame([("k", 1), ("k", 2)], "k STRING, v INT")
    assert rows(relational.lookup(df, dim, ["k"], {"v": "v"})) == [("k", 1), ("k", 2)]


def test_latest_rates_ties_and_null_dates(spark):
    fx = spark.createDataFrame(
        [("SEK", D(2025, 11, 30), 9.0), ("SEK", D(2025, 11, 30), 10.0), ("SEK", D(2025, 10, 31), 11.0),
         ("XXX", None, 3.0), ("BRL", D(2025, 11, 30), 0.0), ("GBP", D(2025, 11, 30), None)],
        "CURRENCYCODE STRING, VALIDITYDATE DATE, AVGRATE DOUBLE")
    assert rows(currency.latest_rates(fx)) == [
        ("BRL", D(2025, 11, 30), 0.0), ("GBP", D(2025, 11, 30), None), ("SEK", D(2025, 11, 30), 10.0)]


def test_rate_default_and_conversion(spark):
    fx = spark.createDataFrame([("GBP", D(2025, 11, 30), 0.8), ("EUR", D(2025, 11, 30), 2.0),
                                ("BRL", D(2025, 11, 30), 0.0)],
                               "CURRENCYCODE STRING, VALIDITYDATE DATE, AVGRATE DOUBLE")
    df = spark.createDataFrame([("GBP", 100.0), ("EUR", 100.0), ("BRL", 100.0), ("PLN", 100.0),
                                (None, 100.0), ("eur", 100.0)], "CD_CURRENCY STRING, X_LOC DOUBLE")
    out = currency.convert_currency(currency.enrich_rate(df, fx), ["X"])
    got = {r[0]: (r[2], r[3], r[4]) for r in out.collect()}
    assert got["GBP"] == (0.8, False, 125.0)
    assert got["EUR"] == (2.0, False, 100.0)
    assert got["BRL"] == (1.0, True, 100.0)
    assert got["PLN"] == (1.0, True, 100.0)
    assert got[None] == (1.0, True, 100.0)
    assert got["eur"] == (1.0, True, 100.0)


def test_battery_averages_current_rows_only(spark):
    specs = spark.createDataFrame(
        [("S", "J", 40.0, 200.0, True), ("S", "J", 60.0, None, True), ("S", "J", None, 300.0, True),
         ("S", "J", 999.0, 999.0, False), ("S", "J", 999.0, 999.0, None)],
        "dataHeader_subsidiaryCode STRING, jatocode STRING, vehiclebatterycapacity DOUBLE, "
        "vehicleelectricrange DOUBLE, dataHeader_current BOOLEAN")
    assert rows(enrich.battery_averages(specs)) == [("S", "J", 50.0, 250.0)]


def test_latest_per_key_all_null_dates_still_yield_a_row(spark):
    df = spark.createDataFrame([("k", None, 1.0), ("k", None, 2.0), ("j", D(2025, 1, 31), 5.0),
                                ("j", None, 9.0)], "k STRING, d DATE, v DOUBLE")
    assert rows(relational.latest_per_key(df, ["k"], "d", ["v"])) == [
        ("j", D(2025, 1, 31), 5.0), ("k", None, 2.0)]


def test_union_keeps_one_row_per_feed(spark):
    a = spark.createDataFrame([("FLEET", "K")], "SOURCE_TABLE STRING, KEY_CONTRACT STRING")
    b = spark.createDataFrame([("ORDER", "K")], "SOURCE_TABLE STRING, KEY_CONTRACT STRING")
    assert relational.union_feeds([a, b]).count() == 2


def test_column_builders(spark):
    df = spark.createDataFrame(
        [("A", "7", "POOL FLEET", D(2024, 3, 31), 100.0, 9000.0, None, 1095, 30, None),
         ("A", None, "pool fleet", D(2024, 1, 15), 1.0, 2.0, 3.0, 30, 30, 0),
         ("B", "1", None, None, None, None, None, None, 30, -1),
         ("B", "2", "POOL FLEET ", None, None, None, None, None, 30, 45)],
        "a STRING, b STRING, p STRING, d DATE, x DOUBLE, y DOUBLE, z DOUBLE, days BIGINT, "
        "init BIGINT, rev BIGINT")
    out = df.select(X.composite_key("a", "b"), X.funded_flag("p"), X.previous_month_end("d"),
                    X.total_sale("x", "y", "z"), X.duration_months("days"),
                    X.effective_estimate("rev", "init")).collect()
    assert [tuple(r) for r in out] == [
        ("A_7", "Y", D(2024, 2, 29), None, 36.5, 30),
        (None, "N", D(2023, 12, 31), 6.0, 1.0, 30),
        ("B_1", "N", None, None, None, 30),
        ("B_2", "N", None, None, None, 45)]


def test_overdue_flag_and_days(spark):
    as_of = D(2025, 12, 2)
    df = spark.createDataFrame([(D(2025, 12, 1), None, None), (D(2025, 12, 2), None, None),
                                (D(2025, 12, 3), None, None), (None, None, None),
                                (D(2025, 11, 1), "N", 5)], "due DATE, flag STRING, days BIGINT")
    out = df.select(X.overdue_flag("flag", "due", as_of), X.overdue_days("days", "due", as_of)).collect()
    assert [tuple(r) for r in out] == [("Y", 1), ("N", 0), ("N", 0), ("N", 0), ("N", 5)]


def test_calendar_month_starting_on_holiday(spark):
    countries = spark.createDataFrame([("FR",), ("FR",), (None,)], "country STRING")
    hol = spark.createDataFrame([("FR", D(2024, 1, 1)), ("FR", D(2024, 1, 1)), ("DE", D(2024, 1, 2))],
                                "country STRING, holiday DATE")
    cal = calendar.working_day_calendar(countries, hol, D(2024, 1, 1), D(2024, 1, 8))
    got = {r[1]: (r[2], r[3]) for r in cal.collect()}
    assert got[D(2024, 1, 1)] == (False, None)
    assert [got[D(2024, 1, d)][1] for d in (2, 3, 4, 5)] == [1, 2, 3, 4]
    assert got[D(2024, 1, 6)] == (False, None)
    assert got[D(2024, 1, 8)] == (True, 5)
    later = calendar.working_day_calendar(countries, hol, D(2024, 1, 4), D(2024, 1, 4))
    assert later.collect()[0][3] == 3


def test_due_for_refresh_on_weekend_is_empty(spark):
    subs = spark.createDataFrame([("S1", "FR", 1), ("S2", None, 1)],
                                 "subsidiaryCode STRING, ISO_COUNTRY_CODE STRING, REFRESH_WAVE INT")
    hol = spark.createDataFrame([], "country STRING, holiday DATE")
    assert calendar.due_for_refresh(subs, hol, D(2025, 11, 29)).count() == 0
    assert rows(calendar.due_for_refresh(subs, hol, D(2025, 12, 1)), "subsidiaryCode") == [("S1",)]


def test_snapshots_keep_three_months_on_disk(spark, tmp_path):
    def month(p, n):
        return spark.createDataFrame([(p, i) for i in range(n)], "DATE_FROM DATE, v INT")

    table = str(tmp_path / "snapshots")
    periods = [D(2025, 8, 31), D(2025, 9, 30), D(2025, 10, 31), D(2025, 11, 30)]
    for p in periods + [D(2025, 11, 30), D(2025, 8, 31)]:
        held = refresh.load_snapshot(spark, month(p, 2), table, p)
    assert sorted(r[0] for r in held.collect()) == sorted(periods[1:] * 2)
    assert {f.name for f in tmp_path.rglob("DATE_FROM=*")} == {f"DATE_FROM={p}" for p in periods[1:]}
    # A skipped month: October and December stay, September and November's empty reload leave nothing.
    refresh.load_snapshot(spark, month(D(2025, 11, 30), 0), table, D(2025, 11, 30))
    held = refresh.load_snapshot(spark, month(D(2025, 12, 31), 1), table, D(2025, 12, 31))
    assert sorted(r[0] for r in held.collect()) == [D(2025, 10, 31)] * 2 + [D(2025, 12, 31)]


def test_every_task_writes_its_rows_of_a_snapshot(spark, tmp_path):
    """The rows of a month aren't brought together first, which would leave the writing to few tasks."""
    rows = spark.range(0, 400, 1, 4).select("id", F.lit(D(2025, 11, 30)).alias("DATE_FROM"))
    held = refresh.load_snapshot(spark, rows, str(tmp_path / "snapshots"), D(2025, 11, 30))
    assert held.count() == 400 and len(list(tmp_path.rglob("*.parquet"))) == 4


def test_token_mask_is_opaque_and_consistent(spark):
    # Made-up identifiers for the test.
    df = spark.createDataFrame([("WVW123",), ("WVW123",), (None,), ("7",), ("gh",)], "vin STRING")
    out = [r[0] for r in df.select(masking.token()(F.col("vin"))).collect()]
    assert out[0] == out[1] and out[0] != "WVW123" and out[2] is None
    assert len(set(out[i] for i in (0, 3, 4))) == 3
    for raw, tok in zip(["WVW123", "WVW123", None, "7", "gh"], out):
        if raw is not None:
            assert raw not in tok


def test_keep_last_mask(spark):
    df = spark.createDataFrame([("AB123CD",), ("XY",), (None,), ("",)], "p STRING")
    out = [r[0] for r in df.select(masking.keep_last(3)(F.col("p"))).collect()]
    assert out == ["XXXX3CD", "XY", None, ""]


def test_compare_periods_classification(spark):
    old = spark.createDataFrame([("S", "1", 10.0, "a"), ("S", "2", 5.0, "a"), ("S", "3", None, "a"),
                                 ("S", "5", 1.0, "a"), ("S", "5", 2.0, "a"), ("S", "6", 1.0, "a"),
                                 ("S", "7", 1.0, "a"), ("S", "7", 1.0, "a")],
                                "s STRING, c STRING, p DOUBLE, other STRING")
    new = spark.createDataFrame([("S", "1", 12.0, "a"), ("S", "3", None, "a"), ("S", "4", 7.0, "a"),
                                 ("S", "5", 1.0, "a"), ("S", "6", 1.0, "a"), ("S", "6", 1.0, "b"),
                                 ("S", "7", 1.0, "a")], "s STRING, c STRING, p DOUBLE, other STRING")
    out = history.compare_periods(old, new, ["s", "c"], ["p"], {"d": "p"})
    # Key 6 differs only outside the measures on the new side: still two distinct rows.
    # Key 7 is an exact repeat on the old side: one row.
    assert rows(out) == [("S", "1", "changed", 2.0), ("S", "2", "removed", None),
                         ("S", "3", "unchanged", None), ("S", "4", "added", None),
                         ("S", "5", "ambiguous", None), ("S", "6", "ambiguous", None),
                         ("S", "7", "unchanged", 0.0)]


def test_change_versions_runs_and_gaps(spark):
    df = spark.createDataFrame(
        [("k", D(2025, 8, 31), 1), ("k", D(2025, 9, 30), 1), ("k", D(2025, 11, 30), 1),
         ("j", D(2025, 8, 31), 1), ("j", D(2025, 9, 30), 2), ("j", D(2025, 10, 31), 1),
         ("x", D(2025, 8, 31), 1), ("x", D(2025, 8, 31), 2)], "k STRING, d DATE, v INT")
    out = history.change_versions(df, ["k"], "d", ["v"])
    assert rows(out, "k", "version", "valid_from", "valid_to", "v", "is_current") == [
        ("j", 1, D(2025, 8, 31), D(2025, 8, 31), 1, False),
        ("j", 2, D(2025, 9, 30), D(2025, 9, 30), 2, False),
        ("j", 3, D(2025, 10, 31), D(2025, 10, 31), 1, True),
        ("k", 1, D(2025, 8, 31), D(2025, 11, 30), 1, True)]


def test_validate_rows_counts_every_rule_per_group(spark):
    df = spark.createDataFrame([("A", "1", 5.0), ("A", "1", -1.0), ("A", None, None), (None, "2", 3.0)],
                               "g STRING, c STRING, price DOUBLE")
    out = quality.validate_rows(df, {"positive": "price > 0"}, "g", unique_key=["g", "c"])
    assert rows(out) == [("A", "key_unique", 3, 3), ("A", "positive", 3, 2),
                         (None, "key_unique", 1, 1), (None, "positive", 1, 0)]


def test_codes_that_differ_in_one_character_share_a_gapped_form(spark):
    from fleetmart.plans.identity import with_gaps
    codes = ["AB1", "AB2", "A1", "BA1", "A", "B", "AAAA", "AAAB", "1:AB"]
    forms = {}
    for row in with_gaps(spark.createDataFrame([(c,) for c in codes], "code string"), "code").collect():
        forms.setdefault(row["code"], set()).add(row["gapped"])
    for one in codes:
        for other in codes:
            differ = len(one) == len(other) and sum(a != b for a, b in zip(one, other)) == 1
            assert one == other or bool(forms[one] & forms[other]) == differ


def test_rows_without_a_key_are_dealt_out(spark):
    """Rows without a key reach many partitions of a shuffled join, and the result stays the same."""
    left = spark.range(4000).selectExpr("'A' AS sub", "if(id < 3900, NULL, string(id)) AS code", "string(id) AS contract")
    dim = spark.range(3900, 4000).selectExpr("'A' AS s", "nullif(string(id), '') AS c", "id AS found")
    with_hint = dim.hint("merge")
    plain, dealt = (relational.lookup(left, with_hint, {"sub": "s", "code": "c"}, {"found": "found"}, spread_by=by) for by in (None, "contract"))
    assert rows(plain) == rows(dealt)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        fixed = relational.lookup(left, with_hint, {"sub": "s", "code": "c"}, {"found": "found"}, spread_by="contract")
        sizes = fixed.withColumn("task", F.spark_partition_id()).where("code IS NULL").groupBy("task").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) > 1 and max(row["count"] for row in sizes) < 2000
