"""Odometer corrections against brute force, and curves that never rise."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetmart.plans.lifetime import never_rising, odometer_corrections, outside_longest_rise
from tests.conftest import data_dir
from tests.oracle import duck


def longest(values: list[int]) -> int:
    """Length of the longest choice of ``values`` that never falls, comparing each with all before."""
    best: list[int] = []
    for i, value in enumerate(values):
        best.append(1 + max((best[j] for j in range(i) if values[j] <= value), default=0))
    return max(best, default=0)


@given(st.lists(st.integers(0, 6), max_size=12))
def test_fewest_values_are_marked(values):
    kept = [value for value, marked in zip(values, outside_longest_rise(values)) if not marked]
    assert kept == sorted(kept)
    assert len(kept) == longest(values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_odometer_corrections(spark, folder):
    src = data_dir(folder)
    rows = odometer_corrections(spark, src).collect()
    expected = duck(src).execute(
        "SELECT DISTINCT subsidiaryCode, vehicleDelivery_vehicleCode AS v, deliveryDate, vehicleDelivery_vehicleMileageCurrent AS km "
        "FROM mileage_readings WHERE v IS NOT NULL AND deliveryDate IS NOT NULL AND km IS NOT NULL").fetchall()
    assert sorted(tuple(r)[:4] for r in rows) == sorted(expected)
    vehicles = defaultdict(list)
    for row in sorted(rows):
        vehicles[row[:2]].append(row)
    for readings in vehicles.values():
        kept = [r.km for r in readings if not r.wrong]
        assert kept == sorted(kept)
        assert {r.wrong_readings for r in readings} == {len(readings) - len(kept)}
        assert len(kept) == longest([r.km for r in readings])
    assert any(r.wrong for r in rows)


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(1, 4)), min_size=1, max_size=6))
def test_curve_is_closest_of_all_that_never_rise(points):
    values, weights = zip(*points)

    def error(curve):
        return sum(w * (v - c) ** 2 for v, w, c in zip(values, weights, curve))

    fitted = never_rising(list(values), list(weights))
    assert all(a >= b - 1e-9 for a, b in zip(fitted, fitted[1:]))
    # The best curve is made of levels, each the mean of its values: try every way to cut.
    for many in range(len(values)):
        for cuts in combinations(range(1, len(values)), many):
            curve = []
            for a, b in zip((0, *cuts), (*cuts, len(values))):
                curve += [sum(v * w for v, w in points[a:b]) / sum(weights[a:b])] * (b - a)
            if all(a >= b for a, b in zip(curve, curve[1:])):
                assert error(fitted) <= error(curve) + 1e-9
