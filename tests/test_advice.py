"""Switches, coverage, spending drivers, curves and monthly reports: hand-worked rows, brute force and laws."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from dosewise import jobs
from dosewise.functions.fits import decay_curves
from dosewise.operators import coverage, opportunities, switches
from dosewise.operators.catalogue import catalogue_from
from dosewise.operators.savings import SavingsSources, first_entity, savings_for_entity
from dosewise.session import materialize
from dosewise.sources.tables import load_tables

from .fixtures import FACT_SCHEMA, savings_sources

A, B, OTHER = "0101010A0AAAGAG", "0101010A0BBABAG", "0202020B0AAAHAH"


def _sources(spark, rows):
    """``rows``: pct, practice, code, cost, quantity, month number of 2016."""
    base = savings_sources(spark)
    facts = spark.createDataFrame([("", pct, practice, code, "n", 1, float(cost), float(cost), quantity, dt.datetime(2016, month, 1))
                                   for pct, practice, code, cost, quantity, month in rows], FACT_SCHEMA)
    practices = spark.createDataFrame([("P1", "p", 4, "X"), ("P2", "p", 4, "X"), ("P9", "p", 1, "X")],
                                      "code string, name string, setting int, ccg_id string")
    return SavingsSources(facts, practices, base.substitutions, base.tariff)


def test_switch_plan_by_hand(spark):
    # B costs 2 a unit at P1 and 0.5 at P2, 1.25 on average; A costs 1.
    src = _sources(spark, [("X", "P1", B, 20, 10, 9), ("X", "P2", B, 5, 10, 9), ("X", "P2", A, 10, 10, 9), ("X", "P1", B, 99, 0, 9),
                           ("X", "P9", A, 1, 100, 9)])
    bnf = spark.createDataFrame([(A, "plain", "c", "c")], "presentation_code string, presentation string, chemical string, chemical_code string")
    got = [tuple(r) for r in switches.switch_plan(src, bnf, "2016-09-01").collect()]
    assert got == [("X", B, None, A, "plain", A, 20, pytest.approx(10.0))]
    causes = [tuple(r) for r in switches.savings_causes(src).collect()]
    assert causes == [(dt.date(2016, 9, 1), "X", "brand", 1, pytest.approx(10.0))]


def test_switches_made_by_hand(spark):
    # Before: half A, half B. Now: all A at 1 a unit, while another group still pays 3 for B.
    src = _sources(spark, [("X", "P1", A, 10, 10, 8), ("X", "P1", B, 10, 10, 8), ("X", "P1", A, 8, 8, 9), ("Y", "P2", B, 30, 10, 9)])
    got = [tuple(r) for r in switches.switches_made(src, months_before=1).collect()]
    assert got == [(dt.date(2016, 9, 1), "X", A, 8, pytest.approx(8.0))]


def test_spend_change_drivers_by_hand(spark):
    src = _sources(spark, [("X", "P1", A, 10, 10, 8), ("X", "P1", A, 30, 15, 9), ("Y", "P2", A, 10, 10, 8), ("Y", "P2", A, 10, 5, 9),
                           ("X", "P1", OTHER, 7, 1, 9), ("Z", "P2", A, 0, 0, 9)])
    got = {r.pct: r for r in coverage.spend_change_drivers(src.facts).collect()}
    assert set(got) == {"X", "Y"}
    x = got["X"]
    assert (x.cost, x.previous_cost) == (37, 10)
    assert [x.price_effect, x.volume_effect, x.local_effect, x.range_effect] == pytest.approx([10, 10, 0, 7])


def test_coverage_and_drivers_add_up(spark, sf_small):
    t = load_tables(spark, sf_small)
    months = {r.month: r for r in t.prescribing.groupBy(F.to_date("month").alias("month")).agg(
        F.count("*").alias("n"), F.sum("net_cost").alias("cost")).collect()}
    for r in jobs.savings_coverage(spark, sf_small).groupBy("month").agg(F.sum("row_count").alias("n"), F.sum("net_cost").alias("cost")).collect():
        assert r.n == months[r.month].n and r.cost == pytest.approx(months[r.month].cost)
    for r in jobs.spend_change_drivers(spark, sf_small).collect():
        assert r.price_effect + r.volume_effect + r.local_effect + r.range_effect == pytest.approx(r.cost - r.previous_cost, abs=1e-6)


def _least_error(t, y):
    """The smallest squared error over a dense grid of rates, each with its best floor and drop."""
    best = np.inf
    for rate in np.geomspace(1e-4, 1, 3000):
        e = np.exp(-rate * t)
        tries = [np.linalg.lstsq(np.stack([np.ones_like(t), e], 1), y, rcond=None)[0], (0, max(0, (e * y).sum() / (e * e).sum())), (y.mean(), 0)]
        best = min([best] + [((y - f - d * e) ** 2).sum() for f, d in tries if f >= 0 and d >= 0])
    return best


def test_decay_curves_are_the_closest():
    t = np.array(opportunities.DEFAULT_THRESHOLDS)
    rng = np.random.default_rng(1)
    rows = [np.zeros(11), np.full(11, 7.0), np.r_[500.0, np.zeros(10)], 100 + 900 * np.exp(-0.004 * t), np.linspace(9e5, 1e5, 11),
            *np.sort(rng.gamma(0.5, 1e4, (20, 11)), 1)[:, ::-1], *(np.cumsum(rng.random((5, 11)) < 0.3, 1)[:, ::-1] * 1e3)]
    floor, drop, rate = decay_curves(t, np.array(rows))
    assert (floor >= 0).all() and (drop >= 0).all() and (rate >= 1e-4).all() and (rate <= 1).all()
    for y, f, d, r in zip(rows, floor, drop, rate):
        assert ((y - f - d * np.exp(-r * t)) ** 2).sum() <= 1.01 * _least_error(t, y) + 0.01


def test_savings_curves_add_up_to_the_sweep(spark, sf_small):
    curves = jobs.ccg_savings_curve(spark, sf_small).collect()
    sweep = {r.threshold: r.total for r in jobs.threshold_sweep(spark, sf_small).collect()}
    for threshold, total in sweep.items():
        assert sum(r.total for r in curves if r.threshold == threshold) == pytest.approx(total)
    assert all(r.fitted == pytest.approx(r.floor + r.drop * np.exp(-r.rate * r.threshold)) for r in curves)


def test_monthly_report_is_not_sorted_before_it_is_stored(spark, sf_small, monkeypatch):
    """A sort works out its whole input twice, and the stored rows are sorted when they are read."""
    plans = []
    monkeypatch.setattr(jobs, "materialize", lambda rows, name: plans.append(
        rows._jdf.queryExecution().optimizedPlan().toString()) or materialize(rows, name))
    jobs.report_savings_by_month(spark, sf_small)
    assert len(plans) == 1 and "Sort [" not in plans[0]


def test_default_entity_comes_from_the_data(spark):
    src = _sources(spark, [("ZZ1", "P1", A, 10, 10, 9), ("QQ1", "P2", A, 30, 10, 9), ("AA1", "P9", A, 1, 1, 9), ("AA2", "P1", OTHER, 5, 0, 9)])
    assert first_entity(src, "2016-09-01") == "QQ1" and first_entity(src, "2012-01-01") is None
    assert {r.pct for r in savings_for_entity(src, "QQ1", "2016-09-01").collect()} == {"QQ1"}
