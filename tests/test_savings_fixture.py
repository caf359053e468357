"""A hand-checked scenario: two practices, two drugs, one month."""

import pytest

from dosewise.operators import opportunities as opp
from dosewise.operators import savings as sv

from .fixtures import savings_sources

MONTH = "2016-08-01"


def _by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


@pytest.mark.parametrize("model,saving_a", [("practice", 810.0), ("row", 900.0)])
def test_by_practice(spark, model, saving_a):
    src = savings_sources(spark)
    got = _by_key(sv.savings_by_practice(src, MONTH, model=model), "practice", "bnf_code")
    assert len(got) == 4
    assert got[("C88087", "040702040AAAMAM")]["possible_savings"] == pytest.approx(saving_a)
    assert got[("C88087", "040702040AAAGAG")]["possible_savings"] == pytest.approx(45.0)
    assert got[("Y02566", "040702040AAAMAM")]["possible_savings"] == 0
    assert got[("Y02566", "040702040AAAGAG")]["possible_savings"] == 0
    assert got[("C88087", "040702040AAAMAM")]["brand_count"] == 2
    assert got[("C88087", "040702040AAAMAM")]["category"] == "A"


def test_deciles(spark):
    src = savings_sources(spark)
    practice = _by_key(sv.benchmark(src, MONTH), "generic_presentation")
    row = _by_key(sv.benchmark(src, MONTH, model="row"), "generic_presentation")
    assert practice[("040702040AAAMAM",)]["lowest_decile"] == pytest.approx(19.0)
    assert practice[("040702040AAAGAG",)]["lowest_decile"] == pytest.approx(55.0)
    assert row[("040702040AAAMAM",)]["lowest_decile"] == pytest.approx(10.0)
    assert row[("040702040AAAGAG",)]["lowest_decile"] == pytest.approx(55.0)


def test_empty_month(spark):
    src = savings_sources(spark)
    assert sv.savings_by_practice(src, "2012-08-01").count() == 0


@pytest.mark.parametrize("model,saving_a", [("practice", 810.0), ("row", 900.0)])
def test_by_ccg_and_product(spark, model, saving_a):
    src = savings_sources(spark)
    ccg = _by_key(sv.savings_by_ccg(src, MONTH, model=model), "bnf_code")
    product = _by_key(sv.savings_by_product(src, MONTH, model=model), "bnf_code")
    for got in (ccg, product):
        assert got[("040702040AAAMAM",)]["possible_savings"] == pytest.approx(saving_a)
        assert got[("040702040AAAGAG",)]["possible_savings"] == pytest.approx(45.0)
        assert got[("040702040AAAMAM",)]["quantity"] == 20
        assert got[("040702040AAAMAM",)]["price_per_dose"] == pytest.approx(55.0)
        assert got[("040702040AAAMAM",)]["avg_brand_count_per_practice"] == pytest.approx(2.0)
        assert got[("040702040AAAGAG",)]["price_per_dose"] == pytest.approx(75.0)


def test_entity_scope(spark):
    src = savings_sources(spark)
    own = sv.savings_for_entity(src, "C88087", MONTH)
    assert sorted(r.possible_savings for r in own.collect()) == [0.0, 0.0]
    everyone = sv.savings_for_entity(src, "C88087", MONTH, benchmark_scope="all")
    assert sorted(r.possible_savings for r in everyone.collect()) == pytest.approx([45.0, 810.0])
    assert sv.savings_for_entity(src, "ZZZ", MONTH).count() == 0


@pytest.mark.parametrize("model,saving_a", [("practice", 810.0), ("row", 900.0)])
def test_opportunities(spark, model, saving_a):
    src = savings_sources(spark)
    per_practice = sv.savings_by_practice(src, MONTH, model=model)
    top1 = _by_key(opp.top_savings_sum(per_practice, "practice", 1), "entity")
    assert top1[("C88087",)]["possible_savings"] == pytest.approx(saving_a)
    assert top1[("Y02566",)]["possible_savings"] == 0
    pres = opp.presentations_in_top_n(per_practice, "practice", 1).collect()
    assert [(r.bnf_code, r.possible_savings) for r in pres] == [("040702040AAAMAM", pytest.approx(saving_a))]
    m100 = opp.savings_at_minimum(per_practice, 100).collect()
    assert [(r.bnf_code, r.top_savings_sum) for r in m100] == [("040702040AAAMAM", pytest.approx(saving_a))]
    m1 = opp.savings_at_minimum(per_practice, 1).collect()
    assert [r.top_savings_sum for r in m1] == pytest.approx([saving_a, 45.0])


def test_savings_never_negative_and_levels_agree(spark):
    src = savings_sources(spark)
    p = sv.savings_by_practice(src, MONTH)
    assert p.where("possible_savings < 0").count() == 0
    total = lambda df: df.agg({"possible_savings": "sum"}).first()[0]
    assert total(p) == pytest.approx(total(sv.savings_by_ccg(src, MONTH)))
    assert total(p) == pytest.approx(total(sv.savings_by_product(src, MONTH)))
