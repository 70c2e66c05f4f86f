"""Grid, exposure and stream reports against plain versions over small made-up results."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dispatchlake import schemas
from dispatchlake.operators import exposure, grid, representatives
from dispatchlake.operators.critical_lines import critical_lines, spanning_lines, splits
from dispatchlake.operators.running import running_totals
from dispatchlake.plans import over_tables
from dispatchlake.streaming import plant_income, ts_stream
from tests.helpers import assert_same_rows, rows_of_spark

ETAPAS = "Bloque bigint, Duracion double, Fecha string"


@pytest.mark.parametrize("parts", [1, 7])
def test_running_totals_across_stretches(spark, parts):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), i, float(rng.randrange(9))) for i in range(600)]
    rows += [("hot", i, 1.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, at int, v double").repartition(parts)
    got = {(r.k, r.at): (r.running, r.total) for r in
           running_totals(df, ["k"], [F.desc("at")], "v").collect()}
    sums = defaultdict(float)
    for k, at, v in sorted(rows, key=lambda r: -r[1]):
        sums[k] += v
        assert got[k, at][0] == sums[k]
    assert len(got) == len(rows)
    assert all(total == sums[k] for (k, _), (_, total) in got.items())


def test_running_totals_of_no_rows(spark):
    none = spark.createDataFrame([], "k string, at int, v double")
    assert running_totals(none, ["k"], [F.asc("at")], "v").collect() == []


def test_income_at_risk_is_the_mean_of_the_worst_twentieth(spark):
    # 41 hydrologies, so the worst twentieth are 3; the price equals the hydrology number.
    plants = [(f"Sim {h}", 1, " A ", 5, 10.0) for h in range(1, 42)]
    plants += [("Sim41", 1, "A", 5, 10.0), ("Sim 1", 1, "B", 5, None), ("Sim 1", 2, "A", 5, 7.0)]
    buses = [(f"Sim  {h}", 1, 5, float(h)) for h in range(1, 42)] + [("Sim 1", 2, 5, None)]
    owners = [("A ", "T", "One", 75.0), ("A", "T", None, 25.0), ("A", "T", "None", None)]
    got = exposure.owner_income_risk(
        spark.createDataFrame(plants, "Hidro string, Bloque bigint, CenNom string, CenBar bigint, CenInyE double"),
        spark.createDataFrame(buses, "Hidro string, Bloque bigint, BarNum bigint, CMgBar double"),
        spark.createDataFrame(owners, "Central string, Tipo string, Empresa string, Participacion double"),
        spark.createDataFrame([(1, 5.0, " 1/4/2027 "), (2, 5.0, "bad")], ETAPAS))
    assert_same_rows(rows_of_spark(got), [("One", 2027, 41, 7.5 * 21, 7.5 * 2), (None, 2027, 41, 2.5 * 21, 2.5 * 2)])


def test_price_duration_falls_as_prices_rise(spark):
    buses = [("Sim 1", 1, 5, 10.0), ("Sim1", 1, 5, 8.0), ("Sim 1", 2, 5, None), ("Sim 2", 1, 5, 8.0),
             ("Sim 2", 2, 5, 0.0), ("Sim 2", 3, 5, 99.0), ("Sim 1", 1, 6, 1.0)]
    got = exposure.price_duration_curve(
        spark.createDataFrame(buses, "Hidro string, Bloque bigint, BarNum bigint, CMgBar double"),
        spark.createDataFrame([(1, 3.0, "x"), (2, 6.0, None), (3, 0.0, "x")], ETAPAS))
    assert_same_rows(rows_of_spark(got), [(5, 10.0, 3.0, 0.25), (5, 8.0, 6.0, 0.5), (5, 0.0, 12.0, 1.0), (6, 1.0, 3.0, 1.0)])


def test_flows_cancel_over_the_grid(spark):
    plants = [("Sim 1", 1, 1, 10, 5.0), ("Sim1", 1, 1, 10, 5.0), ("Sim 1", 1, 2, 10, None)]
    lines = [("Sim 1", 1, 7, 10, 20, 3.0), ("Sim 1", 1, 7, 10, 20, 5.0), ("Sim 1", 1, 8, 20, 20, 9.0)]
    buses = [("Sim 1", 1, 20, 4.0), ("Sim 1", 1, 30, None), ("Sim 1", 9, 40, 1.0)]
    got = rows_of_spark(grid.bus_energy_balance(
        spark.createDataFrame(plants, "Hidro string, Bloque bigint, CenNum bigint, CenBar bigint, CenInyE double"),
        spark.createDataFrame(lines, "Hidro string, Bloque bigint, LinNum bigint, BarA bigint, BarB bigint, LinFluE double"),
        spark.createDataFrame(buses, "Hidro string, Bloque bigint, BarNum bigint, BarRetE double"),
        spark.createDataFrame([(1, 1.0, "1/4/2027")], ETAPAS)).drop("Fecha"))
    assert_same_rows(got, [("Sim1", 10, 5.0, -4.0, 0.0, 1.0), ("Sim1", 20, 0.0, 4.0, 4.0, 0.0),
                           ("Sim1", 30, 0.0, 0.0, 0.0, 0.0)])


LINE_HOURS = "Simul bigint, Eta bigint, Blo bigint, LinNum bigint, BarA bigint, BarB bigint, LinFlu double, FMax double, LinIT_UM double"


def test_spells_and_congestion_agree(spark):
    hours = [(1, 1, 23, 9.0), (1, 1, 24, -9.0), (1, 2, 1, 9.0), (1, 2, 2, 5.0), (1, 2, 3, 9.0), (1, 2, 5, 9.0),
             (1, 2, 6, None), (2, 1, 1, 9.5)]
    lines = spark.createDataFrame([(s, e, b, 4, 1, 2, f, 9.0, 1.0) for s, e, b, f in hours for _ in range(2)], LINE_HOURS)
    prices = spark.createDataFrame([(1, 1, 23, 1, 2.0), (1, 1, 23, 2, 5.0), (1, 1, 24, 1, 7.0)],
                                   "Simul bigint, Eta bigint, Blo bigint, BarNum bigint, CMgBar double")
    assert_same_rows(rows_of_spark(grid.congestion_spells(lines)), [
        (1, 4, 1, 2, 23, 25, 3), (1, 4, 1, 2, 27, 27, 1), (1, 4, 1, 2, 29, 29, 1), (2, 4, 1, 2, 1, 1, 1)])
    congestion = grid.line_congestion(lines, prices)
    assert_same_rows(rows_of_spark(congestion), [(1, 4, 1, 2, 7, 5, 27.0, 7.0), (2, 4, 1, 2, 1, 1, None, 1.0)])
    turned = lines.withColumns({"BarA": F.col("BarB"), "BarB": F.col("BarA"), "LinFlu": -F.col("LinFlu")})
    assert [r.Renta for r in grid.line_congestion(turned, prices).orderBy("Simul").collect()] == [27.0, None]


def _parts(lines, left_out=None):
    up = {}

    def of(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for line in lines:
        a, b = of(line[1]), of(line[2])
        if line != left_out:
            up[a] = b
    parts = defaultdict(set)
    for bus in up:
        parts[of(bus)].add(bus)
    return {bus: part for part in parts.values() for bus in part}


def _critical(lines):
    out = []
    for line in sorted(lines):
        parts = _parts(lines, line)
        if line[2] not in parts[line[1]]:
            out.append((*line, len(parts[line[1]]), len(parts[line[2]])))
    return out


def test_critical_lines_of_random_grids(spark):
    rng = random.Random(5)
    for size in (2, 5, 9, 14, 30) * 12:
        lines = {(n, *sorted(rng.sample(range(size), 2))) for n in range(rng.randrange(1, size * 3 // 2 + 1))}
        assert sorted(splits(lines)) == _critical(lines)
        # Thinning out any share of the lines beforehand changes nothing.
        some = {line for line in lines if rng.random() < 0.6}
        kept = {*sum(spanning_lines(some), []), *sum(spanning_lines(lines - some), [])}
        assert sorted(splits(kept)) == _critical(lines)
    rows = [*lines, *((n, b, a) for n, a, b in lines), (99, 1, 1), (98, None, 1)]
    got = critical_lines(spark.createDataFrame(rows, "LinNum bigint, BarA bigint, BarB bigint"))
    assert sorted(rows_of_spark(got)) == _critical(lines)
    assert critical_lines(spark.createDataFrame([], "LinNum bigint, BarA bigint, BarB bigint")).collect() == []


def test_representatives_match_a_plain_greedy_choice(spark, monkeypatch):
    monkeypatch.setattr(representatives, "BLOCK", 7)
    rng = random.Random(8)
    flows = {f"Sim{h}": [float(rng.randrange(50)) for _ in range(4)] for h in range(23)}
    flows["Sim99"] = flows["Sim3"]
    rows = [(name.replace("m", "m  "), m + 1, 1, q) for name, months in flows.items() for m, q in enumerate(months)]
    rows += [("Sim 1", 1, 1, flows["Sim1"][0]), ("Sim 1", 1, 1, None), ("Sim 1", 9, 1, 1e9), ("Lost", 9, 1, 1.0)]
    got = representatives.representative_hydrologies(
        spark.createDataFrame(rows, "Hidro string, Bloque bigint, EmbNum bigint, EmbAflu double"),
        spark.createDataFrame([(b, 2.0, f"1/{b}/2027") for b in range(1, 5)], ETAPAS), k=4)
    far = lambda a, b: sum(2 * abs(x - y) for x, y in zip(flows[a], flows[b], strict=True))
    chosen, want = [], []
    for n in range(1, 5):
        cost, name = min((sum(min(far(h, c) for c in [*chosen, new]) for h in flows), new)
                         for new in flows if new not in chosen)
        chosen.append(name)
        want.append([n, name, cost, 0])
    for h in flows:
        want[min(range(4), key=lambda i: (far(h, chosen[i]), i))][3] += 1
    assert_same_rows(rows_of_spark(got), [tuple(w) for w in want])


def test_plant_income_survives_restarts_in_any_order(spark, tmp_path):
    """Files of both streams arrive one at a time, and the job is stopped after each."""
    hours = [(1, 1, b) for b in range(1, 5)]
    power = [(*h, None, n, f"P{n}", "T", 10 + n % 2, "bus", "gas", 1.0, p, 9.0)
             for h in hours for n, p in ((1, 5.0), (2, None), (3, 0.0))]
    price = [(*h, None, bus, "bus", p, 1.0, 1.0) for h in hours for bus, p in ((10, 2.0), (11, 3.0), (11, 4.0))]
    schema = {"cen": schemas.TS_PLANT.input_schema, "bar": schemas.TS_BUS.input_schema}
    want = {(*h, n, 10 + n % 2, p, c, None if p is None else p * c) for h in hours
            for n, p in ((1, 5.0), (2, None), (3, 0.0)) for bus, c in ((10, 2.0), (11, 3.0), (11, 4.0))
            if bus == 10 + n % 2}
    for turn, order in enumerate((["cen", "bar", "cen", "bar"], ["bar", "bar", "cen", "cen"])):
        folder = tmp_path / str(turn)
        rest = {"cen": [power[:7], power[5:]], "bar": [price[6:], price[:8]]}
        for table in schema:
            spark.createDataFrame([], schema[table]).write.parquet(f"{folder}/{table}")
        for table in order:
            spark.createDataFrame(rest[table].pop(), schema[table]).coalesce(1).write.mode("append").parquet(
                f"{folder}/{table}")
            arriving = [ts_stream.read_arriving(spark, f"{folder}/{t}", schema[t]) for t in ("cen", "bar")]
            plant_income.stream_plant_income(*arriving, f"{folder}/target", f"{folder}/progress")
        got = rows_of_spark(plant_income.read_plant_income(spark, f"{folder}/target"))
        assert len(got) == len(want) and set(got) == want


def test_prices_of_line_ends_are_never_held_whole(spark, sf0001):
    """However small the stored prices are, they join by sorting; rows are not repeated per measure."""
    plan = over_tables.line_congestion(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "BroadcastHashJoin" not in plan and "Expand" not in plan
