"""Product table derivation on small hand-built catalogues."""

import pytest

from dosewise import jobs
from dosewise.operators import catalogue as c
from dosewise.operators import catalogue_queries as q

VMP = ("vpid long, nm string, invalid long, combprodcd long, pres_statcd long, non_availcd long, "
       "control_info struct<catcd:long>, ont_formcd array<long>")
AMP = ("apid long, vpid long, nm string, desc string, suppcd long, ema string, invalid long, "
       "combprodcd long, parallel_import long, avail_restrictcd long, "
       "ap_info struct<prod_order_no:string>")
VMPP = "vppid long, vpid long, nm string, qtyval double, qty_uomcd long, dtinfo struct<pay_catcd:long,price:long>"
AMPP = ("appid long, apid long, vppid long, nm string, prescrib_info struct<sched_1:long,sched_2:long,"
        "nurse_f:long,dent_f:long,padm:long,acbs:long,fp10_mda:long>, reimb_info struct<bb:long,spec_contcd:long>")
LOOKUPS = "lookup string, cd long, desc string"
CROSSWALK = "row_id long, bnf_code string, dmdid long"


def pinfo(sched_1=None, acbs=None):
    return (sched_1, None, None, None, None, acbs, None)


@pytest.fixture(scope="module")
def cat(spark):
    vmp = spark.createDataFrame([
        (1, "Gen One", None, None, 6, None, (2,), [10, 10]),
        (2, "Gen Two", None, 1, 1, 1, None, None),
        (3, "Gen Three", None, None, 1, None, (None,), []),
        (4, "Gen Four", None, None, 1, None, None, [11]),
        (5, "Bad", 1, None, 1, None, None, None),
    ], VMP)
    amp = spark.createDataFrame([
        # generic 1: availability (1, 4) -> 1
        (101, 1, "Gen One", "Brand 101", 900, "1", None, None, None, 1, ("X1",)),
        (102, 1, "Other", "Brand 102", 901, None, None, None, None, 4, None),
        # generic 2: availability (4, 9) -> 4
        (201, 2, "Two", "Brand 201", 21014611000001102, None, None, None, None, 4, None),
        (202, 2, "Two b", "Brand 202", 900, None, None, None, 1, 9, None),
        # generic 3: availability (9) -> 9; generic 4 has none -> 9
        (301, 3, "Three", "Brand 301", 900, None, None, None, 0, 9, None),
        # unknown generic: never a product
        (901, 99, "Lost", "Lost", 900, None, None, None, None, 1, None),
    ], AMP)
    vmpp = spark.createDataFrame([
        (1001, 1, "p", 30.0, 7, (1, 100)),
        (1002, 1, "p", 60.0, 7, None),
        (2001, 2, "p", 28.0, 8, (3, 50)),
        (3001, 3, "p", None, 7, None),
    ], VMPP)
    ampp = spark.createDataFrame([
        # 101: sched_1 values (1, 1) -> true
        (1, 101, 1001, "a", pinfo(1), (1, None)),
        (2, 101, 1002, "a", pinfo(1), None),
        # 102: (1, null) -> true
        (3, 102, 1001, "a", pinfo(1), None),
        (4, 102, 1001, "a", pinfo(None), (None, 1)),
        # 201: (1, 0) -> false; acbs set
        (5, 201, 2001, "a", pinfo(1, acbs=1), None),
        (6, 201, 2001, "a", pinfo(0), (0, 0)),
        # 202 (rejected as a product) still flags its generic
        (7, 202, 2001, "a", pinfo(None), (None, 1)),
        # 301: (null) -> false
        (8, 301, 3001, "a", pinfo(None), None),
        (9, 301, 3001, "a", None, None),
    ], AMPP)
    lookups = spark.createDataFrame([
        ("SUPPLIER", 900, "Supplier A"), ("SUPPLIER", 901, "Supplier B"),
        ("SUPPLIER", 21014611000001102, "Flavours"),
        ("UNIT_OF_MEASURE", 7, "tablet"), ("UNIT_OF_MEASURE", 7, "tablet"),
        ("ONT_FORM_ROUTE", 10, "tablet.oral"), ("ONT_FORM_ROUTE", 11, "grocery.oral"),
        ("AVAILABILITY_RESTRICTION", 1, "None"), ("AVAILABILITY_RESTRICTION", 4, "Imported"),
        ("AVAILABILITY_RESTRICTION", 9, "Not available"), ("SUPPLIER", 9, "Nine"),
    ], LOOKUPS)
    crosswalk = spark.createDataFrame([
        (1, "0101010A0AAAAAA", 1), (2, "0101010A0BBAAAA", 101), (3, "0101010A0AAABAB", 2),
        (4, "0101010A0AAACAC", 2), (5, None, 3), (6, "9999999999", 777),
    ], CROSSWALK)
    return c.Catalogue(vmp, amp, vmpp, ampp, lookups, crosswalk)


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_products(cat):
    assert sorted(as_map(c.valid_generics(cat), "dmdid", "product_type")) == [1, 2, 3, 4]
    assert sorted(as_map(c.valid_brands(cat), "dmdid", "product_type")) == [101, 102, 201, 301]


def test_schedule_one(cat):
    got = as_map(c.all_packs_schedule_flag(cat), "dmdid", "sched_1")
    assert got == {1: False, 2: False, 3: False, 4: False, 101: True, 102: True, 201: False, 301: False}


def test_availability(cat):
    got = as_map(c.resolve_availability(cat), "dmdid", "avail_restrictcd")
    assert got == {1: 1, 2: 4, 3: 9, 4: 9, 101: 1, 102: 4, 201: 4, 301: 9}
    assert as_map(c.imported_flag(cat), "dmdid", "flag_imported")[2] is True


def test_types_and_crosswalk(cat):
    assert as_map(c.branded_generics(cat), "dmdid", "product_type")[101] == 3
    assert as_map(c.branded_generics(cat), "dmdid", "product_type")[102] == 2
    codes = as_map(c.apply_crosswalk(cat), "dmdid", "bnf_code")
    assert codes[2] == "0101010A0AAACAC" and codes[3] is None and codes[4] is None
    assert [r.dmdid for r in c.unmatched_crosswalk(cat).collect()] == [777]


def test_pack_flags(cat):
    flags = {r.dmdid: r for r in c.any_pack_flags(cat).collect()}
    assert flags[2].acbs and flags[201].acbs and not flags[1].acbs
    special = as_map(c.special_container_flag(cat), "dmdid", "flag_special_containers")
    assert special == {1: True, 2: True, 3: False, 4: False, 101: False, 102: True, 201: False, 301: False}
    bb = as_map(c.broken_bulk_flag(cat), "dmdid", "flag_broken_bulk")
    assert bb[101] is True and bb[1] is False and bb[201] is False
    assert as_map(c.assorted_flavours(cat), "dmdid", "assort_flav")[201] is True
    assert as_map(c.non_bioequivalence_flag(cat), "dmdid", "flag_non_bioequivalence") == {
        1: True, 2: False, 3: False, 4: False, 101: False, 102: False, 201: False, 301: False}
    assert as_map(c.tariff_category(cat), "dmdid", "tariff_category") == {
        1: 1, 2: 3, 3: None, 4: None, 101: 1, 102: 1, 201: 3, 301: None}
    assert as_map(c.controlled_category(cat), "dmdid", "catcd")[1] == 2


def test_product_table(cat):
    table = c.build_product_table(cat)
    assert len(table.columns) == 25
    assert table.count() == 8
    assert table.select("dmdid").distinct().count() == 8


def test_queries(cat):
    routes = q.products_by_route(cat).collect()
    assert sorted((r.dmdid, r.route) for r in routes if r.dmdid == 1) == [(1, "tablet.oral")] * 2
    assert [r.dmdid for r in q.products_by_route(cat, "grocery").collect()] == [4]
    counts = as_map(q.availability_counts(cat), "desc", "count")
    assert counts == {"None": 2, "Imported": 3, "Not available": 3}
    sizes = q.pack_size_counts(cat, "multiple").collect()
    assert [(r.display_name, r.num_packsizes, r.distinct_pack_sizes) for r in sizes] == [("Gen One", 2, 2)]
    flags = {r.bnf_code: r for r in q.product_flags_by_code(cat).collect()}
    assert flags["0101010A0AAAAAA"].num_pack_sizes == 2
    assert flags["0101010A0AAAAAA"].flag_broken_bulk is True
    summary = {r.bnf_code: r for r in q.code_summary(cat).collect()}
    assert summary["0101010A0AAAAAA"].min_pack_size == 30.0
    assert summary["0101010A0AAAAAA"].supplier == "Supplier A"
    assert q.mapped_code_count(cat).first().mapped_codes == 3


CATALOGUE_JOBS = [
    "valid_brands", "valid_generics", "all_packs_schedule_flag", "branded_generics",
    "any_pack_flags", "resolve_availability", "controlled_category", "assorted_flavours",
    "tariff_category", "broken_bulk_flag", "imported_flag", "non_bioequivalence_flag",
    "special_container_flag", "product_amp_bridge", "apply_crosswalk", "build_product_table",
    "product_flags_by_code", "special_container_packs", "products_by_route", "generic_pack_sizes",
    "pack_variants", "non_bioequivalent_generics", "availability_counts", "pack_size_counts",
    "pack_variant_counts", "code_summary", "mapped_code_count", "first_product_per_code",
]


def test_catalogue_jobs_on_tables(spark, sf_medium):
    products = jobs.valid_generics(spark, sf_medium).count() + jobs.valid_brands(spark, sf_medium).count()
    for name in CATALOGUE_JOBS:
        df = getattr(jobs, name)(spark, sf_medium)
        n = df.count()
        if name in ("all_packs_schedule_flag", "any_pack_flags", "resolve_availability", "apply_crosswalk",
                    "build_product_table", "imported_flag", "tariff_category"):
            assert n == products, name
            assert df.select("dmdid").distinct().count() == n, name


def test_single_plan_table_equals_parts(cat, spark, sf_medium):
    from dosewise.sources.tables import load_tables

    for catalogue in (cat, c.catalogue_from(load_tables(spark, sf_medium))):
        one = c.build_product_table(catalogue)
        parts = c.build_product_table_by_parts(catalogue)
        assert one.schema.simpleString() == parts.schema.simpleString()
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, parts.collect()))
