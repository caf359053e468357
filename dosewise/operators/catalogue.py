"""The product table, derived from the product dictionary.

Generic products (VMP) and suppliers' products (AMP) that pass validity rules
become products keyed by ``dmdid``. Flags roll up from packs (AMPP) and generic
packs (VMPP): a brand gets its own packs, a generic the packs of all its
suppliers' products. Roll-ups read the raw AMP table, so a supplier product
rejected as a product still counts for its generic. Each flag is one grouped
aggregate joined by key; nothing is updated in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSORTED_FLAVOURS_SUPPLIER = 21014611000001102
PACK_FLAGS = ("nurse_f", "dent_f", "padm", "acbs", "sched_2", "fp10_mda")

PRODUCT_COLUMNS = ("dmdid", "vpid", "display_name", "ema", "pres_statcd", "avail_restrictcd",
                   "product_type", "non_availcd", "concept_class", "prod_order_no")

PRODUCT_TABLE_COLUMNS = (
    "dmdid", "vpid", "bnf_code", "display_name", "ema", "prod_order_no", "pres_statcd",
    "avail_restrictcd", "product_type", "non_availcd", "concept_class", "catcd",
    "tariff_category", "nurse_f", "dent_f", "sched_1", "sched_2", "padm", "fp10_mda", "acbs",
    "assort_flav", "flag_imported", "flag_broken_bulk", "flag_non_bioequivalence",
    "flag_special_containers")


@dataclass(frozen=True)
class Catalogue:
    """The product dictionary tables and the code crosswalk."""

    vmp: DataFrame
    amp: DataFrame
    vmpp: DataFrame
    ampp: DataFrame
    lookups: DataFrame
    crosswalk: DataFrame


def catalogue_from(tables) -> Catalogue:
    return Catalogue(tables.vmp, tables.amp, tables.vmpp, tables.ampp, tables.lookups,
                     tables.crosswalk)


def lookup_section(lookups: DataFrame, section: str, name: str = "desc") -> DataFrame:
    """(cd, name) for one lookup section; repeated copies collapse to one."""
    return (lookups.where(F.col("lookup") == F.lit(section))
            .select("cd", F.col("desc").alias(name)).distinct())


# ------------------------------------------------------------------ products

def valid_brands(cat: Catalogue) -> DataFrame:
    """Supplier products with a known generic, not invalid, not a combination
    pack beyond code 1 and not a parallel import."""
    amp = cat.amp.join(cat.vmp.select("vpid").distinct(), "vpid", "left_semi")
    amp = amp.where(F.col("invalid").isNull()
                    & (F.col("combprodcd").isNull() | (F.col("combprodcd") == 1))
                    & (F.col("parallel_import").isNull() | (F.col("parallel_import") == 0)))
    return amp.select(
        F.col("apid").alias("dmdid"), "vpid", F.col("desc").alias("display_name"), "ema",
        F.lit(1).alias("pres_statcd"), F.col("avail_restrictcd").cast("int").alias("avail_restrictcd"),
        F.lit(2).alias("product_type"), F.lit(0).alias("non_availcd"), F.lit(2).alias("concept_class"),
        F.col("ap_info.prod_order_no").alias("prod_order_no"))


def valid_generics(cat: Catalogue) -> DataFrame:
    """Generic products that are not invalid and not a combination beyond code 1."""
    vmp = cat.vmp.where(F.col("invalid").isNull()
                        & (F.col("combprodcd").isNull() | (F.col("combprodcd") == 1)))
    return vmp.select(
        F.col("vpid").alias("dmdid"), "vpid", F.col("nm").alias("display_name"), F.lit("0").alias("ema"),
        F.col("pres_statcd").cast("int").alias("pres_statcd"),
        F.lit(None).cast("int").alias("avail_restrictcd"), F.lit(1).alias("product_type"),
        F.col("non_availcd").cast("int").alias("non_availcd"), F.lit(1).alias("concept_class"),
        F.lit(None).cast("string").alias("prod_order_no"))


def base_products(cat: Catalogue) -> DataFrame:
    """Valid generics and valid brands together; their ids never coincide."""
    return valid_generics(cat).unionByName(valid_brands(cat))


def product_amp_bridge(cat: Catalogue, products: DataFrame | None = None) -> DataFrame:
    """(dmdid, apid): a brand links to itself, a generic to all its supplier products.

    Written as an equi-join on an exploded link id rather than an OR condition,
    so Spark can hash-join it instead of running a nested loop.
    """
    products = base_products(cat) if products is None else products
    links = cat.amp.select(F.explode(F.array_distinct(F.array("apid", "vpid"))).alias("dmdid"),
                           "apid").where(F.col("dmdid").isNotNull())
    return links.join(products.select("dmdid"), "dmdid", "left_semi").distinct()


def _flags_of_products(products: DataFrame, flags: DataFrame, names: tuple[str, ...]) -> DataFrame:
    joined = products.select("dmdid").join(flags, "dmdid", "left")
    return joined.select("dmdid", *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in names])


def any_pack_flags(cat: Catalogue, products: DataFrame | None = None) -> DataFrame:
    """Six prescribing flags, true when any linked pack carries the flag."""
    products = base_products(cat) if products is None else products
    per_amp = (cat.ampp.where(F.col("prescrib_info").isNotNull()).groupBy("apid")
               .agg(*[F.bool_or(F.coalesce(F.col(f"prescrib_info.{f}") == 1, F.lit(False))).alias(f)
                      for f in PACK_FLAGS]))
    per_product = (product_amp_bridge(cat, products).join(per_amp, "apid")
                   .groupBy("dmdid").agg(*[F.bool_or(f).alias(f) for f in PACK_FLAGS]))
    return _flags_of_products(products, per_product, PACK_FLAGS)


def all_packs_schedule_flag(cat: Catalogue, products: DataFrame | None = None) -> DataFrame:
    """sched_1 on a brand whose packs with a schedule-1 value all say 1."""
    products = base_products(cat) if products is None else products
    value = F.col("prescrib_info.sched_1")
    per_amp = (cat.ampp.where(F.col("prescrib_info").isNotNull()).groupBy("apid")
               .agg((F.coalesce(F.bool_or(value == 1), F.lit(False))
                     & ~F.coalesce(F.bool_or(value.isNotNull() & (value != 1)), F.lit(False)))
                    .alias("sched_1"))
               .withColumnRenamed("apid", "dmdid"))
    brands = products.where(F.col("product_type") != 1)
    flags = brands.select("dmdid").join(per_amp, "dmdid")
    return _flags_of_products(products, flags, ("sched_1",))


def branded_generics(cat: Catalogue, products: DataFrame | None = None) -> DataFrame:
    """product_type: 1 generic; 3 for a brand named exactly like its generic; else 2."""
    products = base_products(cat) if products is None else products
    names = cat.amp.select(F.col("apid").alias("dmdid"), F.col("nm").alias("_amp_nm"), "vpid").join(
        cat.vmp.select("vpid", F.col("nm").alias("_vmp_nm")), "vpid", "left")
    same = names.where(F.col("_amp_nm") == F.col("_vmp_nm")).select("dmdid", F.lit(True).alias("_same"))
    joined = products.select("dmdid", "product_type").join(same, "dmdid", "left")
    return joined.select("dmdid", F.when(F.col("product_type") == 1, F.lit(1))
                         .when(F.col("_same"), F.lit(3)).otherwise(F.lit(2)).alias("product_type"))


def resolve_availability(cat: Catalogue, products: DataFrame | None = None) -> DataFrame:
    """Availability restriction: a generic takes 1 if any supplier product has 1,
    otherwise its smallest code other than 9; a brand keeps its own. 9 fills
    whatever is still unknown."""
    products = base_products(cat) if products is None else products
    code = F.col("avail_restrictcd")
    per_vpid = cat.amp.groupBy("vpid").agg(
        F.bool_or(code == 1).alias("_any1"),
        F.min(F.when((code != 1) & (code != 9), code)).alias("_other"))
    raw = cat.amp.select(F.col("apid").alias("dmdid"), code.alias("_own"))
    joined = (products.select("dmdid", "vpid", "product_type")
              .join(per_vpid, "vpid", "left").join(raw, "dmdid", "left"))
    generic = F.when(F.coalesce(F.col("_any1"), F.lit(False)), F.lit(1)).otherwise(F.col("_other"))
    value = F.when(F.col("product_type") == 1, generic).otherwise(F.col("_own"))
    return joined.select("dmdid", F.coalesce(value, F.lit(9)).cast("int").alias("avail_restrictcd"))


def controlled_category(cat: Catalogue, products: DataFrame | None = None) -> DataFrame:
    """The generic's controlled-drug category, 0 when absent."""
    products = base_products(cat) if products is None else products
    cats = cat.vmp.select("vpid", F.col("control_info.catcd").alias("_catcd"))
    return (products.select("dmdid", "vpid").join(cats, "vpid", "left")
            .select("dmdid", F.coalesce(F.col("_catcd"), F.lit(0)).cast("int").alias("catcd")))


def tariff_category(cat: Catalogue, products: DataFrame | None = None) -> DataFrame:
    """Smallest tariff payment category among the generic's packs; null is off-tariff."""
    products = base_products(cat) if products is None else products
    per_vpid = cat.vmpp.groupBy("vpid").agg(F.min("dtinfo.pay_catcd").alias("_pay"))
    return (products.select("dmdid", "vpid").join(per_vpid, "vpid", "left")
            .select("dmdid", F.col("_pay").cast("int").alias("tariff_category")))


def broken_bulk_flag(cat: Catalogue, products: DataFrame | None = None) -> DataFrame:
    """A brand with any own pack that may be dispensed as broken bulk."""
    products = base_products(cat) if products is None else products
    per_amp = (cat.ampp.where(F.col("reimb_info").isNotNull()).groupBy(F.col("apid").alias("dmdid"))
               .agg(F.bool_or(F.coalesce(F.col("reimb_info.bb") == 1, F.lit(False))).alias("flag_broken_bulk")))
    flags = products.where(F.col("product_type") != 1).select("dmdid").join(per_amp, "dmdid")
    return _flags_of_products(products, flags, ("flag_broken_bulk",))


def imported_flag(cat: Catalogue, products: DataFrame | None = None) -> DataFrame:
    avail = resolve_availability(cat, products)
    return avail.select("dmdid", (F.col("avail_restrictcd") == 4).alias("flag_imported"))


def non_bioequivalence_flag(cat: Catalogue, products: DataFrame | None = None) -> DataFrame:
    """A generic whose brands may not be bioequivalent (status 6) with a pack."""
    products = base_products(cat) if products is None else products
    with_pack = cat.vmpp.select(F.col("vpid").alias("dmdid")).distinct().withColumn("_pack", F.lit(True))
    joined = products.select("dmdid", "product_type", "pres_statcd").join(with_pack, "dmdid", "left")
    flag = ((F.col("product_type") == 1) & (F.col("pres_statcd") == 6)
            & F.coalesce(F.col("_pack"), F.lit(False)))
    return joined.select("dmdid", F.coalesce(flag, F.lit(False)).alias("flag_non_bioequivalence"))


def special_container_flag(cat: Catalogue, products: DataFrame | None = None) -> DataFrame:
    """Any linked pack needs a special container."""
    products = base_products(cat) if products is None else products
    per_amp = (cat.ampp.where(F.col("reimb_info.spec_contcd") == 1)
               .select("apid").distinct().withColumn("flag_special_containers", F.lit(True)))
    flags = product_amp_bridge(cat, products).join(per_amp, "apid").select(
        "dmdid", "flag_special_containers").distinct()
    return _flags_of_products(products, flags, ("flag_special_containers",))


def assorted_flavours(cat: Catalogue, products: DataFrame | None = None) -> DataFrame:
    """Borderline products of the assorted-flavours supplier that are available
    and borderline-approved (acbs)."""
    products = base_products(cat) if products is None else products
    raw = cat.amp.select(F.col("apid").alias("dmdid"), "suppcd", F.col("avail_restrictcd").alias("_raw"))
    acbs = any_pack_flags(cat, products).select("dmdid", "acbs")
    joined = products.select("dmdid", "product_type").join(raw, "dmdid", "left").join(acbs, "dmdid", "left")
    flag = ((F.col("product_type") != 1) & (F.col("suppcd") == F.lit(ASSORTED_FLAVOURS_SUPPLIER))
            & F.col("_raw").isNotNull() & (F.col("_raw") != 9) & F.col("acbs"))
    return joined.select("dmdid", F.coalesce(flag, F.lit(False)).alias("assort_flav"))


# ---------------------------------------------------------------- crosswalk

def crosswalk_codes(crosswalk: DataFrame) -> DataFrame:
    """(dmdid, bnf_code) from the last sheet row of each id, taken as stored."""
    return (crosswalk.groupBy("dmdid")
            .agg(F.max(F.struct("row_id", "bnf_code")).alias("_last"))
            .select("dmdid", F.col("_last.bnf_code").alias("bnf_code")))


def apply_crosswalk(cat: Catalogue, products: DataFrame | None = None) -> DataFrame:
    """(dmdid, product_type, bnf_code) for every product."""
    products = base_products(cat) if products is None else products
    types = branded_generics(cat, products)
    return (products.select("dmdid").join(types, "dmdid")
            .join(crosswalk_codes(cat.crosswalk), "dmdid", "left")
            .select("dmdid", "product_type", "bnf_code"))


def unmatched_crosswalk(cat: Catalogue, products: DataFrame | None = None) -> DataFrame:
    """Crosswalk rows whose id matches no product."""
    products = base_products(cat) if products is None else products
    return cat.crosswalk.join(products.select("dmdid"), "dmdid", "left_anti").select(
        "row_id", "dmdid", "bnf_code")


def coded_products(cat: Catalogue, products: DataFrame | None = None) -> DataFrame:
    """Base products with the final product_type and the crosswalk's bnf_code."""
    products = base_products(cat) if products is None else products
    coded = apply_crosswalk(cat, products)
    return products.drop("product_type").join(coded, "dmdid")


# ------------------------------------------------------------ product table

def build_product_table(cat: Catalogue) -> DataFrame:
    """The 25-column product table: one row per valid product with every flag.

    One plan: each source table is aggregated once (packs per supplier
    product, supplier products per generic, generic packs per generic) and the
    results are joined to the products by key.
    """
    products = base_products(cat)
    info = F.col("prescrib_info")
    sched = info.getField("sched_1")
    per_amp = cat.ampp.groupBy("apid").agg(
        *[F.bool_or(info.isNotNull() & F.coalesce(info.getField(f) == 1, F.lit(False))).alias(f)
          for f in PACK_FLAGS],
        F.bool_or(info.isNotNull() & F.coalesce(sched == 1, F.lit(False))).alias("_s1_yes"),
        F.bool_or(info.isNotNull() & sched.isNotNull() & (sched != 1)).alias("_s1_no"),
        F.bool_or(F.coalesce(F.col("reimb_info.bb") == 1, F.lit(False))).alias("_bb"),
        F.bool_or(F.coalesce(F.col("reimb_info.spec_contcd") == 1, F.lit(False))).alias("_spec"))
    linked = (product_amp_bridge(cat, products).join(per_amp, "apid")
              .groupBy("dmdid").agg(*[F.bool_or(f).alias(f) for f in PACK_FLAGS],
                                    F.bool_or("_spec").alias("_linked_spec")))
    own = per_amp.select(F.col("apid").alias("dmdid"), "_s1_yes", "_s1_no", "_bb")
    code = F.col("avail_restrictcd")
    per_vpid_amp = cat.amp.groupBy("vpid").agg(
        F.bool_or(code == 1).alias("_any1"),
        F.min(F.when((code != 1) & (code != 9), code)).alias("_other"))
    raw_amp = cat.amp.select(F.col("apid").alias("dmdid"), F.col("avail_restrictcd").alias("_raw"),
                             "suppcd", F.col("nm").alias("_amp_nm"))
    generic_info = cat.vmp.select("vpid", F.col("nm").alias("_vmp_nm"),
                                  F.col("control_info.catcd").alias("_catcd"))
    per_vpid_packs = cat.vmpp.groupBy("vpid").agg(
        F.min("dtinfo.pay_catcd").alias("_pay"), F.count(F.lit(1)).alias("_packs"))
    own_packs = per_vpid_packs.select(F.col("vpid").alias("dmdid"), F.col("_packs").alias("_own_packs"))

    t = (products.drop("avail_restrictcd")
         .join(linked, "dmdid", "left").join(own, "dmdid", "left").join(raw_amp, "dmdid", "left")
         .join(per_vpid_amp, "vpid", "left").join(generic_info, "vpid", "left")
         .join(per_vpid_packs, "vpid", "left").join(own_packs, "dmdid", "left")
         .join(crosswalk_codes(cat.crosswalk), "dmdid", "left"))
    generic = F.col("product_type") == 1
    false = F.lit(False)
    avail = F.coalesce(F.when(generic, F.when(F.coalesce(F.col("_any1"), false), F.lit(1))
                              .otherwise(F.col("_other"))).otherwise(F.col("_raw")), F.lit(9)).cast("int")
    acbs = F.coalesce(F.col("acbs"), false)
    columns = {
        "product_type": F.when(generic, F.lit(1))
                         .when(F.col("_amp_nm") == F.col("_vmp_nm"), F.lit(3)).otherwise(F.lit(2)),
        "avail_restrictcd": avail,
        "catcd": F.coalesce(F.col("_catcd"), F.lit(0)).cast("int"),
        "tariff_category": F.col("_pay").cast("int"),
        "sched_1": ~generic & F.coalesce(F.col("_s1_yes") & ~F.col("_s1_no"), false),
        "assort_flav": F.coalesce(~generic & (F.col("suppcd") == F.lit(ASSORTED_FLAVOURS_SUPPLIER))
                                  & F.col("_raw").isNotNull() & (F.col("_raw") != 9) & acbs, false),
        "flag_imported": avail == 4,
        "flag_broken_bulk": ~generic & F.coalesce(F.col("_bb"), false),
        "flag_non_bioequivalence": generic & (F.col("pres_statcd") == 6)
                                   & F.coalesce(F.col("_own_packs") > 0, false),
        "flag_special_containers": F.coalesce(F.col("_linked_spec"), false),
    }
    columns.update({f: F.coalesce(F.col(f), false) for f in PACK_FLAGS})
    return t.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in PRODUCT_TABLE_COLUMNS])


def build_product_table_by_parts(cat: Catalogue) -> DataFrame:
    """The product table assembled from each flag's own operator (for checks)."""
    products = base_products(cat)
    base = coded_products(cat, products).drop("avail_restrictcd")
    parts = [
        resolve_availability(cat, products), controlled_category(cat, products),
        tariff_category(cat, products), any_pack_flags(cat, products),
        all_packs_schedule_flag(cat, products), assorted_flavours(cat, products),
        broken_bulk_flag(cat, products), non_bioequivalence_flag(cat, products),
        special_container_flag(cat, products),
    ]
    table = base
    for part in parts:
        table = table.join(part, "dmdid", "left")
    table = table.withColumn("flag_imported", F.col("avail_restrictcd") == 4)
    return table.select(*PRODUCT_TABLE_COLUMNS)
