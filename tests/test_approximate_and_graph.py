"""Queries without a SQL statement, checked against brute-force versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pandas as pd

from dispatchlake.operators.forecast import inflow_forecast
from dispatchlake.operators.network import bus_islands, connected_components
from dispatchlake.plans import over_tables
from tests.helpers import duck


def test_price_quantiles_within_rank_tolerance(spark, sf001):
    got = over_tables.price_quantiles_across_hydrologies(spark, sf001).toPandas()
    mart = over_tables.bus_price_mart_corrected(spark, sf001).where("CMg IS NOT NULL").toPandas()
    values = defaultdict(list)
    for r in mart.itertuples():
        values[(r.BarNom, r.Fecha)].append(r.CMg)
    assert len(got) == len(values)
    for r in got.itertuples():
        vs = sorted(values[(r.BarNom, r.Fecha)])
        n = len(vs)
        assert r.n == n
        slack = math.ceil(0.01 * n)
        for q, p in ((0.1, r.P10), (0.5, r.P50), (0.9, r.P90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == p]
            assert ranks, f"{p} is not one of the prices"
            assert min(abs(k - target) for k in ranks) <= slack


def test_dispatched_plants_within_five_percent(spark, sf001):
    got = over_tables.approx_dispatched_plants(spark, sf001).toPandas()
    exact = duck(sf001).execute("""
        SELECT TRY_CAST(NULLIF(regexp_extract(trim(c.Hidro), '(\\d+)$', 1), '') AS BIGINT) AS Sim,
               CAST(try_strptime(trim(e.Fecha), '%d/%m/%Y') AS DATE) AS Fecha,
               count(DISTINCT CASE WHEN c.CenEgen > 0 THEN c.CenNum END) AS plantas
        FROM blk_cen c JOIN etapas e ON c.Bloque = e.Bloque GROUP BY 1, 2""").df()
    assert len(got) == len(exact)
    got["Fecha"] = pd.to_datetime(got["Fecha"])
    exact["Fecha"] = pd.to_datetime(exact["Fecha"])
    merged = got.merge(exact, on=["Sim", "Fecha"], how="outer", suffixes=("", "_exact"))
    for r in merged.itertuples():
        assert abs(r.plantas - r.plantas_exact) <= 0.05 * r.plantas_exact


def components(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    out = {}
    for start in adj:
        if start in out:
            continue
        seen, stack = {start}, [start]
        while stack:
            for nxt in adj[stack.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    stack.append(nxt)
        root = min(seen)
        for node in seen:
            out[node] = (root, len(seen))
    return out


def test_islands_on_built_lines(spark):
    # Made-up line ends: a chain, a separate pair, a repeated line and a line with a null end.
    rows = [(5, 3), (3, 9), (9, 5), (20, 21), (21, 20), (7, None), (None, 8), (30, 31), (31, 32),
            (32, 33), (33, 34), (34, 35), (35, 36)]
    lines = spark.createDataFrame(rows, "BarA long, BarB long")
    got = {r.BarNum: (r.isla, r.tamano) for r in bus_islands(lines).collect()}
    want = components([(a, b) for a, b in rows if a is not None and b is not None])
    want.update({7: (7, 1), 8: (8, 1)})
    assert got == want


def test_islands_on_lines_table(spark, sf001):
    pairs = [tuple(r) for r in over_tables._t(spark, sf001, "blk_lin").select("BarA", "BarB")
             .distinct().collect()]
    got = {r.BarNum: (r.isla, r.tamano) for r in over_tables.bus_network_islands(spark, sf001).collect()}
    assert got == components(pairs)
    for a, b in pairs:
        assert got[a][0] == got[b][0]


def test_inflow_forecast_matches_pandas(spark, sf001):
    raw = over_tables._t(spark, sf001, "blk_emb")
    got = inflow_forecast(raw, lags=3).toPandas().sort_values(["Hidro", "EmbNum", "Bloque"])
    pdf = raw.toPandas().drop_duplicates()
    pdf["Hidro"] = pdf["Hidro"].str.strip(" ")
    per = pdf.groupby(["Hidro", "EmbNum", "Bloque"], as_index=False)["EmbAflu"].mean()
    to_come = per.groupby(["Hidro", "EmbNum"], as_index=False)["Bloque"].max()
    to_come["Bloque"] += 1
    per = pd.concat([per, to_come]).sort_values(["Hidro", "EmbNum", "Bloque"])
    per["pronostico"] = per.groupby(["Hidro", "EmbNum"])["EmbAflu"].transform(
        lambda s: s.shift(1).rolling(3, min_periods=1).mean())
    assert len(got) == len(per)
    for a, b in zip(got["pronostico"].tolist(), per["pronostico"].tolist()):
        assert (pd.isna(a) and pd.isna(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_inflow_forecast_reaches_the_next_block_and_leaves_gaps_out(spark):
    # Made-up inflows; blocks 3 and 4 are missing.
    rows = [("Sim 1", 1, 1, 10.0), ("Sim 1", 1, 2, 20.0), ("Sim 1 ", 1, 5, 60.0), ("Sim 1", 1, None, 99.0)]
    got = inflow_forecast(spark.createDataFrame(rows, "Hidro string, EmbNum long, Bloque long, EmbAflu double"))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [
        (1, 10.0, None, 0, None), (2, 20.0, 10.0, 1, 10.0), (5, 60.0, 20.0, 1, 40.0), (6, None, 60.0, 1, None)]


def test_compare_studies_keeps_groups_of_either_study(spark):
    from dispatchlake.operators.reports import compare_studies
    # Made-up bus groups: one in both studies, one only in each, one with a null key.
    rows = [("2019-04-01", "Dia", "Sim 1", "norte", 10.0, "base"),
            ("2019-04-01", "Dia", "Sim 1", "norte", 11.0, "alt"),
            ("2019-04-01", "Dia", "Sim 2", "norte", 5.0, "base"),
            ("2019-05-01", "Dia", "Sim 1", "sur", 7.0, "alt"),
            ("2019-05-01", None, "Sim 1", "sur", None, "base"),
            ("2019-05-01", None, "Sim 1", "sur", 3.0, "alt")]
    mart = spark.createDataFrame(rows, "Fecha string, Categoria string, Hidro string, BarNom string, "
                                       "CMg double, NameStudy string")
    got = sorted((tuple(r) for r in compare_studies(mart, "base", "alt").collect()), key=repr)
    want = sorted([("2019-04-01", "Dia", "Sim 1", "norte", 10.0, 11.0, 1.0),
                   ("2019-04-01", "Dia", "Sim 2", "norte", 5.0, None, None),
                   ("2019-05-01", "Dia", "Sim 1", "sur", None, 7.0, None),
                   ("2019-05-01", None, "Sim 1", "sur", None, 3.0, None)], key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:5] == w[:5] and g[5] == w[5]
        assert (g[6] is None and w[6] is None) or abs(g[6] - w[6]) < 1e-9


def test_long_chains_settle(spark):
    order = list(range(2000))
    random.Random(4).shuffle(order)
    chain = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    labels = connected_components(chain).collect()
    assert len(labels) == 2000 and {r.label for r in labels} == {0}
