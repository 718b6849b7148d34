"""Dependencies between columns: what is found, and which rows break it."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fleetmart.operators import dependencies
from fleetmart.operators.dependencies import find_dependencies
from fleetmart.session import shared_dir


def by_brute_force(names: list[str], rows: list[tuple]) -> set[tuple]:
    found = set()
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            pairs = [(r[i], r[j]) for r in rows if i != j and r[i] is not None and r[j] is not None]
            most: dict = {}
            for (value, _), n in Counter(pairs).items():
                most[value] = max(most.get(value, 0), n)
            exceptions = len(pairs) - sum(most.values())
            varied = len(pairs) - max(Counter(y for _, y in pairs).values(), default=0)
            if varied and len(pairs) >= 2 * len(most) and 100 * exceptions <= 5 * varied:
                found.add((a, b, len(pairs), len(most), exceptions, varied))
    return found


@pytest.mark.parametrize("seed", range(3))
def test_matches_brute_force(spark, seed):
    shared_dir(spark)
    pick = random.Random(seed)
    rows = []
    for number in range(400):
        model = pick.choice("abcdefgh")
        fuel = "petrol" if model < "d" else "diesel"
        if pick.random() < 0.005 * seed:
            fuel = "gas"
        rows.append((model, fuel, number // pick.choice([1, 2]), None if pick.random() < 0.6 else model.upper(), "same", None))
    names = ["model", "fuel", "number", "some.times", "constant", "empty"]
    found, breaking = find_dependencies(spark.createDataFrame(
        rows, "model string, fuel string, number long, `some.times` string, constant string, empty string"))
    expected = by_brute_force(names, rows)
    assert {tuple(r) for r in found.select("determinant", "dependent", "rows", "determinant_values", "exceptions", "varied").collect()} == expected
    assert any(e[:2] == ("model", "fuel") for e in expected)
    broken = Counter((r.determinant, r.dependent) for r in breaking.collect())
    assert broken == {e[:2]: e[4] for e in expected if e[4]}
    for r in breaking.where("determinant = 'model' AND dependent = 'fuel'").collect():
        assert r.row.fuel == r.other == "gas" and r.row.model == r.value
        assert r.expected == ("petrol" if r.value < "d" else "diesel")


@pytest.mark.parametrize("most_broadcast", [0, 50_000])
def test_breaking_rows_come_whole_and_as_often_as_they_occur(spark, monkeypatch, most_broadcast):
    """Also if they are too many to broadcast, if a row breaks two dependencies, and beside NULL and empty values."""
    shared_dir(spark)
    monkeypatch.setattr(dependencies, "MOST_BROADCAST", most_broadcast)
    rows = [(model, fuel, "", None) for model, fuel in (("a", "petrol"), ("b", "diesel")) for _ in range(100)]
    odd = [("a", "diesel", "x", None), ("a", "diesel", "x", None), (None, "diesel", "", 1)]
    found, breaking = find_dependencies(spark.createDataFrame(rows + odd, "model string, fuel string, note string, number long"))
    assert {("model", "fuel"), ("fuel", "model")} <= {(r.determinant, r.dependent) for r in found.collect()}
    broken = Counter((r.determinant, r.value, r.dependent, r.other, r.expected, tuple(r.row)) for r in breaking.collect())
    assert broken == {("model", "a", "fuel", "diesel", "petrol", odd[0]): 2, ("fuel", "diesel", "model", "a", "b", odd[0]): 2}


def test_whole_rows_are_not_shuffled_for_every_dependency(spark):
    """Few breaking rows are looked up where the rows are."""
    shared_dir(spark)
    rows = spark.range(2000).selectExpr("id % 4 AS model", "if(id = 5, 9, id % 4) AS fuel", "string(id) AS number")
    _, breaking = find_dependencies(rows)
    plan = breaking._jdf.queryExecution().optimizedPlan().toString()
    assert breaking.count() > 0 and plan.count("strategy=broadcast") == 2


def test_pairs_ruled_out_are_not_looked_at_again(spark, monkeypatch):
    """Unrelated columns are left aside after half of the first look."""
    shared_dir(spark)
    rows = spark.range(8000).selectExpr("id % 400 AS model", "id % 400 % 7 AS fuel", "pmod(hash(id), 11) AS colour", "pmod(hash(-id), 13) AS doors")
    looks, side_by_side = [], dependencies._side_by_side
    monkeypatch.setattr(dependencies, "_side_by_side", lambda rows, pairs, *a, **b: looks.append(set(pairs)) or side_by_side(rows, pairs, *a, **b))
    left = dependencies._after_first_look(rows, dependencies.possible_pairs(rows))
    assert looks[1] < looks[0] and (2, 1) in looks[0] - looks[1]
    assert (0, 1) in left and (2, 1) not in left


def test_empty_table(spark):
    shared_dir(spark)
    found, breaking = find_dependencies(spark.createDataFrame([], "a string, b long"))
    assert found.count() == breaking.count() == 0
