"""Operators on small built inputs, against stated examples and brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dosewise.functions.codes import generic_code
from dosewise.functions.factors import quantity_factors
from dosewise.operators import merge, opportunities, ranking, trends
from dosewise.operators.filters import scan_month

from .fixtures import FACT_SCHEMA, linear_percentile

SUBS = ("row_id long, source_code string, code_to_merge string, really_equivalent string, "
        "formulation string, alternative_formulation string")


def test_resolve_substitutions_order_and_cleaning(spark):
    subs = spark.createDataFrame([
        (1, "a", "b", "Y", "f", "g"), (2, "b", "c", "Y", "f", "g"), (3, "c", "d", "Y", "f", "g"),
        (4, " e\t", "f ", "Y", "f", "g"), (5, "x", "y", "y", "f", "g"), (6, "x", "z", " Y", "f", "g"),
        (7, "x", "y", None, "f", "g"), (8, "e", "f", "Y", "f", "g"), (9, "p", "q", "N", "f", "g"),
        (10, "q", "r", "Y", "f", "g"),
    ], SUBS)
    got = [(r.row_id, r.source_code, r.code_to_merge)
           for r in merge.resolve_substitutions(subs).orderBy("row_id").collect()]
    assert got == [(1, "a", "b"), (4, "e", "f"), (10, "q", "r")]


def test_merge_is_one_hop(spark):
    pairs = spark.createDataFrame([(1, "A", "B"), (2, "C", "D")], "row_id long, source_code string, code_to_merge string")
    facts = spark.createDataFrame([("B",), ("D",), ("A",), ("B ",)], "bnf_code string")
    got = [r.bnf_code for r in merge.merge_codes(facts, pairs).collect()]
    assert sorted(got) == ["A", "A", "B ", "C"]


def test_generic_code_examples(spark):
    df = spark.createDataFrame([("0601060D0BBAAA0",), ("040702040BBAAA0",), ("04070204011",),
                                ("040702040BIACAM",), ("0601060U0AAAZA0",), ("21220000023  ",)],
                               "bnf_code string")
    got = {r.bnf_code: r.g for r in df.select("bnf_code", generic_code("bnf_code").alias("g")).collect()}
    assert got == {"0601060D0BBAAA0": "0601060D0AAA0A0", "040702040BBAAA0": None, "04070204011": None,
                   "040702040BIACAM": "040702040AAAMAM", "0601060U0AAAZA0": "0601060U0AAA0A0",
                   "21220000023  ": None}
    again = df.select(generic_code("bnf_code").alias("g")).where("g is not null").select(
        F.col("g"), generic_code("g").alias("gg"))
    assert all(r.g == r.gg for r in again.collect())


def test_quantity_factors_examples(spark):
    df = spark.createDataFrame([(30,), (36,), (1,), (0,), (-4,), (10007,)], "quantity long")
    got = {r.quantity: sorted(r.f) for r in df.select("quantity", quantity_factors("quantity").alias("f")).collect()}
    assert got[30] == [1, 2, 3, 5, 6, 10, 15, 30]
    assert len(got[36]) == 9
    assert got[1] == [1] and got[0] == [] and got[-4] == []
    assert got[10007] == [1]


def _brute_factors(n, max_factor):
    out = set()
    for i in range(1, min(int(n ** 0.5), int(max_factor ** 0.5)) + 1):
        if n % i == 0:
            out.add(i)
            if n // i != i and n // i <= max_factor:
                out.add(n // i)
    return sorted(out)


def test_quantity_factors_brute_force(spark):
    values = list(range(1, 400)) + [4900, 5000, 10000, 99991]
    df = spark.createDataFrame([(v,) for v in values], "quantity long")
    for max_factor in (5000, 100):
        got = {r.quantity: sorted(r.f) for r in df.select("quantity", quantity_factors("quantity", max_factor).alias("f")).collect()}
        assert all(got[v] == _brute_factors(v, max_factor) for v in values)


def test_ntile_trim_matches_window_ntile(spark):
    rows = [("c%d" % (i % 7), "name", (i % 11) + 1, float((i * 37) % 101)) for i in range(250)]
    df = spark.createDataFrame(rows, "bnf_code string, bnf_name string, quantity long, net_cost double")
    from dosewise.operators.variation import ntile_trim
    kept = ntile_trim(df)
    assert kept.count() == 240
    w = Window.orderBy(F.col("net_cost") / F.col("quantity"), "bnf_code", "bnf_name", "quantity", "net_cost")
    brute = df.withColumn("ntile", F.ntile(100).over(w)).where("ntile <= 95")
    key = ["bnf_code", "bnf_name", "quantity", "net_cost", "ntile"]
    assert sorted(map(tuple, kept.select(*key).collect())) == sorted(map(tuple, brute.select(*key).collect()))


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_exact_percentiles_brute_force_with_hot_group(spark, partitions):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(3000)]
    rows += [("g%d" % g, float(rnd.randint(0, 1000))) for g in range(40) for _ in range(rnd.randint(1, 9))]
    rows += [("nulls", None), ("one", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r for r in ranking.exact_percentiles(df, ["g"], "v", {"p10": 0.1, "p50": 0.5, "p95": 0.95},
                                                      num_partitions=partitions).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p95", 0.95)):
            assert got[g][name] == pytest.approx(linear_percentile(values, q))
        assert got[g].n == len(values)


def test_equal_values_do_not_meet_in_one_partition(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(ranking, "materialize", lambda df, purpose: stored.append(df.persist()) or stored[-1])
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(7).cast("double").alias("v"))
    found = ranking.exact_percentiles(rows, [], "v", {"p50": 0.5, "p95": 0.95}, num_partitions=8, mean="m").first()
    values = sorted(float(i) if i % 10 == 0 else 7.0 for i in range(20_000))
    assert found.n == 20_000 and found.m == pytest.approx(sum(values) / 20_000)
    assert found.p50 == 7.0 and found.p95 == pytest.approx(linear_percentile(values, 0.95))
    assert stored[0].count() == len(set(values))

    ranked = ranking.ordered_positions(rows, [], ["v"], num_partitions=8)
    assert [r["_pos"] for r in ranked.orderBy("_pos").select("_pos").collect()] == list(range(20_000))
    largest = stored[1].groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 5_000


def test_rank_trend_example(spark):
    months = [dt.date(2016, m, 1) for m in (1, 2, 4, 9)]
    ranks = spark.createDataFrame([(m, "99P", 1.0, 1.0, r) for m, r in zip(months, (1, 5, 12, 14))]
                                  + [(dt.date(2016, 1, 1), "ABC", 1.0, 1.0, 1)],
                                  "month date, pct string, pmean double, p50th double, p_rank int")
    fit = trends.rank_trend(ranks).collect()
    assert len(fit) == 1
    assert fit[0].slope == pytest.approx(4.6) and fit[0].intercept == pytest.approx(1.1)
    assert fit[0].ssr == pytest.approx(4.2)
    moved = trends.rank_movers(trends.rank_trend(ranks)).collect()
    assert [(m.direction, m.size) for m in moved] == [("dropped", 17)]


def test_monthly_rank_is_dense(spark):
    prices = spark.createDataFrame([(dt.date(2016, 1, 1), p, v, v) for p, v in
                                    (("A", 1.0), ("B", 1.0), ("C", 3.0))],
                                   "month date, pct string, pmean double, p50th double")
    assert [r.p_rank for r in trends.monthly_price_rank(prices).collect()] == [1, 1, 2]


def _facts(spark, rows):
    month = dt.datetime(2016, 9, 1)
    full = [(None, "AAA", p, c, "n", 1, cost, cost, q, month) for p, c, q, cost in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_scan_month_absent_month(spark):
    facts = _facts(spark, [("P1", "X", 30, 60.0)])
    assert scan_month(facts, "2012-08-01").count() == 0
    assert scan_month(facts, "2016-09-01", "X%").count() == 1


def test_sweep_and_describe(spark):
    sav = spark.createDataFrame([("a", 5.0), ("b", 100.0), ("c", 500.0), ("d", 0.0)],
                                "bnf_code string, possible_savings double")
    sweep = opportunities.threshold_sweep(sav).orderBy("threshold").collect()
    totals = [r.total for r in sweep]
    assert totals[0] == 600.0 and totals[-1] == 0.0 and totals == sorted(totals, reverse=True)
    desc = opportunities.describe_values(sav, "possible_savings").first()
    assert desc["count"] == 4 and desc["p50"] == pytest.approx(52.5) and desc["p25"] == pytest.approx(3.75)
    empty = opportunities.describe_values(sav.where("false"), "possible_savings").first()
    assert empty["count"] == 0 and empty["mean"] is None and empty["p50"] is None
    trimmed = opportunities.quantile_trim(sav, "possible_savings", 0.95).collect()
    assert sorted(r.bnf_code for r in trimmed) == ["a", "b", "d"]


def test_persistent_savings_runs(spark):
    rows = [("P1", "A", "X", dt.date(2016, m, 1), s) for m, s in
            ((1, 5.0), (2, 5.0), (3, 0.0), (4, 1.0), (5, 1.0), (6, 1.0), (7, 2.0), (9, 3.0))]
    rows += [("P2", "A", "X", dt.date(2015, 12, 1), 1.0), ("P2", "A", "X", dt.date(2016, 1, 1), 1.0),
             ("P2", "A", "X", dt.date(2016, 2, 1), 1.0)]
    history = spark.createDataFrame(rows, "practice string, pct string, bnf_code string, month date, "
                                          "possible_savings double")
    got = [(r.practice, r.first_month.month, r.months, r.possible_savings)
           for r in opportunities.persistent_savings(history).collect()]
    assert got == [("P1", 4, 4, 5.0), ("P2", 12, 3, 3.0)]


def _sequential_accept(rows):
    """Walk approved rows in order, as the sheet is meant to be read."""
    seen, accepted = set(), []
    for row_id, src, dst, ok in sorted(rows):
        if ok != "Y":
            continue
        src, dst = src.strip(), dst.strip()
        if src not in seen and dst not in seen:
            accepted.append((row_id, src, dst))
        seen.update((src, dst))
    return accepted


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_resolve_substitutions_equals_sequential_walk(spark, seed):
    rnd = random.Random(seed)
    codes = [f"C{i}" for i in range(12)]
    rows = [(i, rnd.choice(codes) + rnd.choice(["", " ", "\t"]), rnd.choice(codes),
             rnd.choice(["Y", "Y", "Y", "N", "y", " Y", None]), "f", "g") for i in range(1, 60)]
    subs = spark.createDataFrame(rows, SUBS)
    got = [tuple(r) for r in merge.resolve_substitutions(subs).orderBy("row_id").collect()]
    assert got == _sequential_accept([(r[0], r[1], r[2], r[3]) for r in rows])
