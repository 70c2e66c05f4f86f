"""Supply tracing and water value curves against plain versions over small made-up results."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from dispatchlake.operators import supply, water_values
from tests.helpers import assert_same_rows, rows_of_spark

ETAPAS = "Bloque bigint, Duracion double, Fecha string"
PLANTS = "Hidro string, Bloque bigint, CenNum bigint, CenBar bigint, CenTip string, CenInyE double"
LINES = "Hidro string, Bloque bigint, LinNum bigint, BarA bigint, BarB bigint, LinFluE double"
MONTH = dt.date(2027, 4, 1)


def traced(spark, plants, lines, etapas=((1, 5.0, "1/4/2027"), (2, 5.0, " 01/04/2027 "), (3, 5.0, "bad"))):
    return rows_of_spark(supply.supply_origin(
        spark.createDataFrame(plants, PLANTS), spark.createDataFrame(lines, LINES),
        spark.createDataFrame(etapas, ETAPAS)))


def test_energy_keeps_its_mix_along_lines(spark):
    plants = [("Sim 1", 1, 1, 10, "T ", 30.0), ("Sim1", 1, 1, 10, "T", 30.0), ("Sim 1", 1, 2, 10, "E", 10.0),
              ("Sim 1", 1, 3, 20, "E", 20.0), ("Sim 1", 1, 4, 20, None, 5.0), ("Sim 1", 1, 5, 20, "F", None),
              ("Sim 1", 1, 6, 20, "F", -4.0), ("Sim 1", 2, 1, 10, "T", 2.0), ("Sim 1", 3, 1, 10, "T", 99.0)]
    # Bus 30 and 40 pass energy to each other that no plant made; bus 50 gets some from an unknown bus.
    lines = [("Sim 1", 1, 1, 20, 10, -20.0), ("Sim 1", 1, 2, 30, 40, 7.0), ("Sim 1", 1, 3, 40, 30, 7.0),
             ("Sim 1", 1, 4, None, 50, 3.0), ("Sim 1", 1, 5, 20, 60, None), ("Sim 1", 1, 6, 20, 60, 0.0)]
    want = {10: (42.0, 10.0, 0.0, 32.0), 20: (45.0, 25.0, 0.0, 15.0), 30: (7.0, 0.0, 0.0, 0.0),
            40: (7.0, 0.0, 0.0, 0.0), 50: (3.0, 0.0, 0.0, 0.0)}
    assert_same_rows(traced(spark, plants, lines), [
        ("Sim1", MONTH, bus, kind, energy, paso) for bus, (paso, *energies) in want.items()
        for kind, energy in zip("EFT", energies)])


def test_energy_that_runs_in_circles(spark):
    rng = random.Random(4)
    plants = [("Sim 1", 1, i, rng.randrange(12), rng.choice("TEF"), rng.uniform(1, 50)) for i in range(9)]
    lines = [("Sim 1", 1, i, rng.randrange(15), rng.randrange(15), rng.uniform(-200, 200)) for i in range(40)]
    flows = [(a, b, e) if e > 0 else (b, a, -e) for *_, a, b, e in lines]
    paso = defaultdict(float)
    for bus, e in [(p[3], p[5]) for p in plants] + [(b, e) for _, b, e in flows]:
        paso[bus] += e
    share = defaultdict(float)
    for _ in range(4000):
        new = defaultdict(float)
        for *_, bus, kind, e in plants:
            new[bus, kind] += e / paso[bus]
        for a, b, e in flows:
            for kind in "TEF":
                new[b, kind] += share[a, kind] * e / paso[b]
        share = new
    assert_same_rows(traced(spark, plants, lines), [
        ("Sim1", MONTH, bus, kind, share[bus, kind] * e, e) for bus, e in paso.items() for kind in "EFT"
        if kind in {p[4] for p in plants}])


def test_supply_of_no_plants_or_lines(spark):
    assert traced(spark, [], []) == []
    assert traced(spark, [], [("Sim 1", 1, 1, 1, 2, 5.0)]) == []
    assert traced(spark, [("Sim 1", 1, 1, 1, "T", 5.0)], []) == [("Sim1", MONTH, 1, "T", 5.0, 5.0)]


def falling(points):
    """The curve by its definition: the least over starts of the highest mean over ends."""
    by_x = defaultdict(list)
    for x, y in points:
        by_x[x].append(y)
    xs = sorted(by_x)
    mean = {}
    for i in range(len(xs)):
        seen = []
        for j in range(i, len(xs)):
            seen += by_x[xs[j]]
            mean[i, j] = sum(seen) / len(seen)
    return [(x, len(by_x[x]), min(max(mean[s, e] for e in range(i, len(xs))) for s in range(i + 1)))
            for i, x in enumerate(xs)]


@pytest.mark.parametrize("max_points", [4, 1000])
def test_falling_curves_however_they_are_cut(spark, max_points):
    rng = random.Random(8)
    curves = {"noise": [(rng.randrange(40), rng.uniform(0, 9)) for _ in range(90)],
              "falling": [(i, 50.0 - i) for i in range(30)], "rising": [(i, float(i)) for i in range(30)],
              "flat": [(i, 3.0) for i in range(30)], "one": [(5, 1.0), (5, 2.0)],
              "drift": [(i, 20 - i / 3 + rng.choice([-4, 4])) for i in range(60)]}
    rows = [(k, x, float(y)) for k, points in curves.items() for x, y in points]
    rows += [(None, 1, 1.0), ("one", None, 1.0), ("one", 1, None)]
    got = water_values.falling_curves(spark.createDataFrame(rows, "k string, x int, y double"), ["k"], max_points)
    assert_same_rows(rows_of_spark(got), [(k, *row) for k, points in curves.items() for row in falling(points)])


def test_water_values_count_repeats_once(spark):
    states = [("Sim 1", 7, 1, 10.0, 5.0), ("Sim1 ", 7, 1, 10.0, 5.0), ("Sim 1", 7, 1, 9.0, None),
              ("Sim 2", 7, 1, 20.0, 8.0), ("Sim 2", 7, 2, 20.0, 2.0), ("Sim 3", 7, 1, None, 9.0),
              ("Sim 3", 7, 3, 1.0, 9.0)]
    got = water_values.water_value_curves(
        spark.createDataFrame(states, "Hidro string, EmbNum bigint, Bloque bigint, EmbVfin double, EmbPSom double"),
        spark.createDataFrame([(1, 5.0, "1/4/2027"), (2, 5.0, "1/4/2027"), (3, 5.0, "bad")], ETAPAS))
    assert_same_rows(rows_of_spark(got), [(7, MONTH, 10.0, 5.0, 1), (7, MONTH, 20.0, 5.0, 2)])
