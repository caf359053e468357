"""Questions asked of the product dictionary: routes, packs, summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import catalogue as c
from .catalogue import Catalogue, lookup_section


def _coded(cat: Catalogue) -> DataFrame:
    return c.coded_products(cat)


def special_container_packs(cat: Catalogue) -> DataFrame:
    """(dmdid, apid, appid, display_name) for linked packs needing a special container."""
    products = c.base_products(cat)
    packs = cat.ampp.where(F.col("reimb_info.spec_contcd") == 1).select("apid", "appid")
    return (c.product_amp_bridge(cat, products).join(packs, "apid")
            .join(products.select("dmdid", "display_name"), "dmdid")
            .select("dmdid", "apid", "appid", "display_name"))


def products_by_route(cat: Catalogue, prefix: str | None = None) -> DataFrame:
    """Each product with each form-route of its generic, optionally by route prefix."""
    routes = lookup_section(cat.lookups, "ONT_FORM_ROUTE", "route")
    forms = cat.vmp.select("vpid", F.explode("ont_formcd").alias("cd"))
    out = (_coded(cat).select("dmdid", "vpid", "bnf_code", "display_name")
           .join(forms, "vpid").join(routes, "cd"))
    if prefix is not None:
        out = out.where(F.col("route").startswith(prefix))
    return out.select("dmdid", "bnf_code", "display_name", "route")


def generic_pack_sizes(cat: Catalogue, dmdid: int | None = None) -> DataFrame:
    """Pack quantity and unit of each generic product's packs."""
    units = lookup_section(cat.lookups, "UNIT_OF_MEASURE", "unit_of_measure")
    packs = cat.vmpp.select(F.col("vpid").alias("dmdid"), "vppid", "qtyval",
                            F.col("qty_uomcd").alias("cd")).join(units, "cd")
    out = _coded(cat).select("dmdid", "bnf_code", "display_name").join(packs, "dmdid")
    if dmdid is not None:
        out = out.where(F.col("dmdid") == F.lit(dmdid))
    return out.select("dmdid", "bnf_code", "display_name", "vppid", "qtyval", "unit_of_measure")


def pack_variants(cat: Catalogue, dmdid: int | None = None) -> DataFrame:
    """Every actual pack of a product: supplier description, quantity and unit."""
    products = c.base_products(cat)
    units = lookup_section(cat.lookups, "UNIT_OF_MEASURE", "unit_of_measure")
    packs = (cat.ampp.select("apid", "appid", "vppid")
             .join(cat.vmpp.select("vppid", "qtyval", F.col("qty_uomcd").alias("cd")), "vppid")
             .join(units, "cd"))
    out = (c.product_amp_bridge(cat, products)
           .join(cat.amp.select("apid", F.col("desc").alias("amp_desc")), "apid")
           .join(packs, "apid")
           .join(c.coded_products(cat, products).select("dmdid", "bnf_code"), "dmdid"))
    if dmdid is not None:
        out = out.where(F.col("dmdid") == F.lit(dmdid))
    return out.select("dmdid", "apid", "appid", "bnf_code", "amp_desc", "qtyval", "unit_of_measure")


def non_bioequivalent_generics(cat: Catalogue, contains: str | None = None) -> DataFrame:
    """Generic products with status 6 (brands may differ), one row per pack."""
    flagged = cat.vmp.where(F.col("pres_statcd") == 6).select(F.col("vpid").alias("dmdid"))
    packs = cat.vmpp.select(F.col("vpid").alias("dmdid"), "vppid")
    out = (_coded(cat).select("dmdid", "bnf_code", "display_name")
           .join(flagged, "dmdid", "left_semi").join(packs, "dmdid"))
    if contains is not None:
        out = out.where(F.col("bnf_code").contains(contains))
    return out.select("dmdid", "vppid", "bnf_code", "display_name")


def availability_counts(cat: Catalogue) -> DataFrame:
    """Products per availability restriction description, fewest first."""
    descs = lookup_section(cat.lookups, "AVAILABILITY_RESTRICTION")
    avail = c.resolve_availability(cat).select(F.col("avail_restrictcd").cast("long").alias("cd"))
    return (avail.join(descs, "cd").groupBy("desc").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("count", "desc"))


def pack_size_counts(cat: Catalogue, only: str = "single") -> DataFrame:
    """Generic products per display name with their number of pack rows.

    ``only='single'`` keeps names with exactly one pack row, ``'multiple'`` those
    with more. The count is of rows, not sizes; ``distinct_pack_sizes`` counts
    sizes.
    """
    rows = generic_pack_sizes(cat)
    first = F.min(F.struct("dmdid", "vppid", "bnf_code", "unit_of_measure"))
    out = rows.groupBy("display_name").agg(
        F.count("qtyval").alias("num_packsizes"),
        F.count_distinct("qtyval").alias("distinct_pack_sizes"),
        first.alias("_first"))
    if only == "single":
        out = out.where(F.col("num_packsizes") == 1)
    elif only == "multiple":
        out = out.where(F.col("num_packsizes") > 1)
    else:
        raise ValueError(f"unknown selection {only!r}")
    return (out.select("display_name", F.col("_first.dmdid").alias("dmdid"),
                       F.col("_first.bnf_code").alias("bnf_code"), "num_packsizes",
                       "distinct_pack_sizes", F.col("_first.unit_of_measure").alias("unit_of_measure"))
            .orderBy(F.desc("num_packsizes"), F.asc("display_name")))


def pack_variant_counts(cat: Catalogue) -> DataFrame:
    """Number of actual pack variants (with a known quantity) per product."""
    products = c.base_products(cat)
    rows = (c.product_amp_bridge(cat, products).join(cat.ampp.select("apid", "vppid"), "apid")
            .join(cat.vmpp.select("vppid", "qtyval"), "vppid"))
    counts = rows.groupBy("dmdid").agg(F.count("qtyval").alias("num_pack_sizes"))
    return (c.coded_products(cat, products).select("dmdid", "bnf_code", "display_name")
            .join(counts, "dmdid")
            .orderBy(F.desc("num_pack_sizes"), F.asc("dmdid")))


def code_summary(cat: Catalogue) -> DataFrame:
    """One row per presentation code summarising its products.

    Joined rows are (product, linked supplier product with a known supplier,
    generic pack, form-route). The smallest pack and the pack count aggregate
    all of them; the descriptive fields come together from the row with the
    lowest dmdid, then apid, then vppid, then form code (nulls last).
    """
    products = c.base_products(cat)
    coded = c.coded_products(cat, products).where(F.col("bnf_code").isNotNull())
    tariff = c.tariff_category(cat, products)
    suppliers = lookup_section(cat.lookups, "SUPPLIER", "supplier").withColumnRenamed("cd", "suppcd")
    routes = lookup_section(cat.lookups, "ONT_FORM_ROUTE", "route").withColumnRenamed("cd", "formcd")
    units = lookup_section(cat.lookups, "UNIT_OF_MEASURE", "dose_unit").withColumnRenamed("cd", "qty_uomcd")
    amps = cat.amp.select("apid", F.col("vpid").alias("amp_vpid"), "suppcd").join(suppliers, "suppcd")
    packs = cat.vmpp.select(F.col("vpid").alias("amp_vpid"), "vppid", "qtyval", "qty_uomcd")
    vmps = cat.vmp.select(F.col("vpid").alias("amp_vpid"), "pres_statcd",
                          F.explode_outer("ont_formcd").alias("formcd"))
    rows = (coded.select("dmdid", "bnf_code", "display_name", "product_type")
            .join(tariff, "dmdid")
            .join(c.product_amp_bridge(cat, products), "dmdid")
            .join(amps, "apid")
            .join(packs, "amp_vpid")
            .join(vmps, "amp_vpid")
            .join(routes, "formcd", "left")
            .join(units, "qty_uomcd", "left"))
    pick = F.min(F.struct(
        "dmdid", "apid", "vppid", F.col("formcd").isNull().alias("_nullform"), "formcd",
        "display_name", "product_type", (F.col("pres_statcd") != 6).alias("bioequivalence"),
        "route", "dose_unit", F.col("tariff_category").isNotNull().alias("in_tariff"), "supplier"))
    out = rows.groupBy("bnf_code").agg(F.min("qtyval").alias("min_pack_size"),
                                       F.count("qtyval").alias("pack_size_count"), pick.alias("_r"))
    return out.select(
        "bnf_code", F.col("_r.dmdid").alias("dmd_id"), F.col("_r.display_name").alias("name"),
        F.col("_r.product_type").alias("product_type"), F.col("_r.bioequivalence").alias("bioequivalence"),
        "min_pack_size", "pack_size_count", F.col("_r.route").alias("route"),
        F.col("_r.dose_unit").alias("dose_unit"), F.col("_r.in_tariff").alias("in_tariff"),
        F.col("_r.supplier").alias("supplier"))


def mapped_code_count(cat: Catalogue) -> DataFrame:
    """Number of distinct non-null presentation codes on products."""
    return c.apply_crosswalk(cat).agg(F.count_distinct("bnf_code").alias("mapped_codes"))


def product_flags_by_code(cat: Catalogue) -> DataFrame:
    """Per code of a generic product: pack count and four product flags, one row per code.

    Only what these flags need is derived, not the whole product table: supplier packs and supplier products are reduced
    to one row per generic first. Broken bulk is set on brands, so any valid brand of the generic counts.
    """
    packs = cat.ampp.groupBy("apid").agg(
        F.bool_or(F.coalesce(F.col("reimb_info.bb") == 1, F.lit(False))).alias("bulk"),
        F.bool_or(F.coalesce(F.col("reimb_info.spec_contcd") == 1, F.lit(False))).alias("special"))
    brands = c.valid_brands(cat).select(F.col("dmdid").alias("apid"), F.lit(True).alias("brand")).distinct()
    code = F.col("avail_restrictcd")
    supplied = (cat.amp.join(packs, "apid", "left").join(brands, "apid", "left").groupBy(F.col("vpid").alias("dmdid")).agg(
        F.bool_or(F.col("bulk") & F.col("brand")).alias("bulk"), F.bool_or("special").alias("special"),
        F.bool_or(code == 1).alias("available"), F.min(F.when((code != 1) & (code != 9), code)).alias("restriction")))
    sizes = cat.vmpp.groupBy(F.col("vpid").alias("dmdid")).agg(F.count("*").alias("sizes"))
    rows = (c.valid_generics(cat).select("dmdid", "pres_statcd")
            .join(c.crosswalk_codes(cat.crosswalk).where(F.col("bnf_code").isNotNull()), "dmdid")
            .join(supplied, "dmdid", "left").join(sizes, "dmdid", "left"))

    def any_of(flag) -> Column:
        return F.coalesce(F.bool_or(flag), F.lit(False))

    return rows.groupBy("bnf_code").agg(
        F.coalesce(F.max("sizes"), F.lit(0)).cast("long").alias("num_pack_sizes"),
        any_of(~F.coalesce("available", F.lit(False)) & (F.col("restriction") == 4)).alias("flag_imported"),
        any_of("bulk").alias("flag_broken_bulk"),
        any_of((F.col("pres_statcd") == 6) & F.col("sizes").isNotNull()).alias("flag_non_bioequivalence"),
        any_of("special").alias("flag_special_containers"))


def off_tariff_products(cat: Catalogue) -> DataFrame:
    """Products with a code, no tariff category and no availability restriction."""
    products = c.base_products(cat)
    return (c.coded_products(cat, products).drop("avail_restrictcd")
            .where(F.col("bnf_code").isNotNull())
            .join(c.tariff_category(cat, products), "dmdid")
            .join(c.resolve_availability(cat, products), "dmdid")
            .where(F.col("tariff_category").isNull() & (F.col("avail_restrictcd") == 1)))


def first_product_per_code(cat: Catalogue) -> DataFrame:
    """Per code, the off-tariff unrestricted product with the lowest id."""
    return (off_tariff_products(cat).groupBy("bnf_code")
            .agg(F.min(F.struct("dmdid", "display_name")).alias("_p"))
            .select("bnf_code", F.col("_p.dmdid").alias("dmdid"),
                    F.col("_p.display_name").alias("display_name")))


def supplier_counts(cat: Catalogue, codes: DataFrame) -> DataFrame:
    """For products on the given codes, product/supplier-product pairs per supplier.

    ``codes`` has a ``bnf_code`` column. A pair is a product on one of the codes
    and a supplier product of the same generic whose supplier is known.
    """
    return (_supplier_pairs(cat, codes).groupBy("supplier").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("supplier")))


def suppliers_by_code(cat: Catalogue, codes: DataFrame) -> DataFrame:
    """(bnf_code, suppliers): the sorted names of each code's suppliers, joined by '; '. Codes without any are left out."""
    return _supplier_pairs(cat, codes).groupBy("bnf_code").agg(
        F.array_join(F.array_sort(F.collect_set("supplier")), "; ").alias("suppliers"))


def _supplier_pairs(cat: Catalogue, codes: DataFrame) -> DataFrame:
    suppliers = lookup_section(cat.lookups, "SUPPLIER", "supplier").withColumnRenamed("cd", "suppcd")
    chosen = (c.coded_products(cat).join(codes.select("bnf_code").distinct(), "bnf_code", "left_semi")
              .select("bnf_code", "vpid"))
    return chosen.join(cat.amp.select("apid", "vpid", "suppcd"), "vpid").join(suppliers, "suppcd")
