"""The stored savings history agrees with single-month savings and resumes."""

import datetime as dt

from pyspark.sql import functions as F
from dosewise.operators.savings import SavingsSources, savings_by_practice
from dosewise.sources.tables import load_tables


def test_monthly_totals_match_history(spark, sf_small):
    from dosewise.operators.opportunities import monthly_savings_totals

    t = load_tables(spark, sf_small)
    src = SavingsSources(t.prescribing, t.practices, t.substitutions, t.tariff)
    single = savings_by_practice(src, "2016-09-01")
    expected = {}
    for r in single.collect():
        expected[r.pct] = expected.get(r.pct, 0.0) + r.possible_savings
    history = single.withColumn("month", F.lit(dt.date(2016, 9, 1)))
    got = {r.entity: r.possible_savings for r in monthly_savings_totals(history).collect()}
    assert set(got) == set(expected)
    for k in got:
        assert abs(got[k] - expected[k]) < 1e-6
