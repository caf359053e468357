"""Ready-to-run jobs: each reads a folder of tables and returns a DataFrame.

Every function takes ``(spark, tables_dir)`` and applies the library's
defaults: month 2016-09-01, net cost, the practice-mean benchmark at the 10th
percentile and standard GP practices (setting 4). They are thin compositions
of the operators; call the operators directly to change parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.dates import DEFAULT_MONTH
from .operators import audits, coverage, distributions, packs, switches, trends, variation
from .operators import catalogue as cat_ops
from .operators import catalogue_queries as catq
from .operators import filters, merge, opportunities as opp, savings as sv
from .plans import history, report
from .session import materialize, new_work_dir
from .sources.sinks import export_csv
from .sources.tables import Tables, load_tables

MONTH = DEFAULT_MONTH


def _sources(t: Tables) -> sv.SavingsSources:
    return sv.SavingsSources(t.prescribing, t.practices, t.substitutions, t.tariff)


# ---------------------------------------------------------------- savings core

def scan_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One month of prescribing rows (all codes)."""
    return filters.scan_month(load_tables(spark, tables_dir).prescribing, MONTH)


def resolve_substitutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted equivalent-code pairs of the substitution sheet."""
    return merge.resolve_substitutions(load_tables(spark, tables_dir).substitutions)


def generic_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct prescribed code with its generic-equivalent code."""
    return filters.generic_codes(load_tables(spark, tables_dir).prescribing)


def exclude_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All prescribing rows except non-comparable codes."""
    t = load_tables(spark, tables_dir)
    return filters.with_date_month(filters.exclude_codes(t.prescribing))


def standard_practice_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All prescribing rows of standard GP practices."""
    t = load_tables(spark, tables_dir)
    return filters.with_date_month(filters.standard_practice_rows(t.prescribing, t.practices))


def decile_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per generic code: the 10th percentile of practices' mean unit prices."""
    t = load_tables(spark, tables_dir)
    return sv.benchmark(_sources(t), MONTH).select("generic_presentation", "lowest_decile")


def row_decile_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per generic code: the 10th percentile of all row unit prices."""
    t = load_tables(spark, tables_dir)
    return sv.benchmark(_sources(t), MONTH, model="row").select("generic_presentation", "lowest_decile")


def approx_row_decile_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-model benchmark from a quantile sketch, for very large months."""
    t = load_tables(spark, tables_dir)
    return sv.benchmark(_sources(t), MONTH, model="approx_row").select(
        "generic_presentation", "lowest_decile")


def savings_by_practice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floored savings per practice and generic code."""
    return sv.savings_by_practice(_sources(load_tables(spark, tables_dir)), MONTH)


def savings_by_ccg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Savings rolled up to buyer group and generic code."""
    return sv.savings_by_ccg(_sources(load_tables(spark, tables_dir)), MONTH)


def savings_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Savings rolled up to generic code."""
    return sv.savings_by_product(_sources(load_tables(spark, tables_dir)), MONTH)


def savings_for_entity(spark: SparkSession, tables_dir: str, entity: str | None = None) -> DataFrame:
    """Savings of one buyer group or practice against its own benchmark; by default of the first group with savings."""
    src = _sources(load_tables(spark, tables_dir))
    return sv.savings_for_entity(src, entity or sv.first_entity(src, MONTH) or "", MONTH)


# ------------------------------------------------------------ opportunities

def _practice_savings(spark, tables_dir):
    return sv.savings_by_practice(_sources(load_tables(spark, tables_dir)), MONTH)


def top_savings_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each practice's three largest savings rows."""
    return opp.top_savings_rows(_practice_savings(spark, tables_dir), "practice", 3)


def top_savings_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of each practice's three largest savings."""
    return opp.top_savings_sum(_practice_savings(spark, tables_dir), "practice", 3)


def presentations_in_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per generic code, the savings it contributes to practices' top three."""
    return opp.presentations_in_top_n(_practice_savings(spark, tables_dir), "practice", 3)


def savings_at_minimum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per generic code, the total of practice savings of at least 1000."""
    return opp.savings_at_minimum(_practice_savings(spark, tables_dir), 1000.0)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total practice savings at or above 10, 110, ..., 1010."""
    return opp.threshold_sweep(_practice_savings(spark, tables_dir))


def total_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand total of practice savings."""
    return opp.total_savings(_practice_savings(spark, tables_dir))


def top_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five practices with the largest top-three savings."""
    return opp.top_entities(opp.top_savings_sum(_practice_savings(spark, tables_dir), "practice", 3), 5)


def describe_top_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of practices' top-ten savings totals."""
    sums = opp.top_savings_sum(_practice_savings(spark, tables_dir), "practice", 10)
    return opp.describe_values(sums, "possible_savings")


def quantile_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practices' top-ten savings totals below their 95th percentile."""
    sums = opp.top_savings_sum(_practice_savings(spark, tables_dir), "practice", 10)
    return opp.quantile_trim(sums, "possible_savings", 0.95).select("entity", "possible_savings")


# --------------------------------------------------------------- catalogue



def _catalogue(spark, tables_dir):
    return cat_ops.catalogue_from(load_tables(spark, tables_dir))


def valid_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier products eligible for the product table."""
    return cat_ops.valid_brands(_catalogue(spark, tables_dir))


def valid_generics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generic products eligible for the product table."""
    return cat_ops.valid_generics(_catalogue(spark, tables_dir))


def all_packs_schedule_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.all_packs_schedule_flag(_catalogue(spark, tables_dir))


def branded_generics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.branded_generics(_catalogue(spark, tables_dir))


def any_pack_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.any_pack_flags(_catalogue(spark, tables_dir))


def resolve_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.resolve_availability(_catalogue(spark, tables_dir))


def controlled_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.controlled_category(_catalogue(spark, tables_dir))


def assorted_flavours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.assorted_flavours(_catalogue(spark, tables_dir))


def tariff_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.tariff_category(_catalogue(spark, tables_dir))


def broken_bulk_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.broken_bulk_flag(_catalogue(spark, tables_dir))


def imported_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.imported_flag(_catalogue(spark, tables_dir))


def non_bioequivalence_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.non_bioequivalence_flag(_catalogue(spark, tables_dir))


def special_container_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.special_container_flag(_catalogue(spark, tables_dir))


def product_amp_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.product_amp_bridge(_catalogue(spark, tables_dir))


def apply_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes for products. Sheet rows matching no product are written as a
    report (CSV with header) beside the result; ``unmatched_crosswalk`` returns
    them as a DataFrame."""
    cat = _catalogue(spark, tables_dir)
    export_csv(cat_ops.unmatched_crosswalk(cat), f"{new_work_dir(spark, 'crosswalk')}/unmatched.csv")
    return cat_ops.apply_crosswalk(cat)


def unmatched_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.unmatched_crosswalk(_catalogue(spark, tables_dir))


def build_product_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.build_product_table(_catalogue(spark, tables_dir))


def product_flags_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catq.product_flags_by_code(_catalogue(spark, tables_dir))


def special_container_packs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catq.special_container_packs(_catalogue(spark, tables_dir))


def products_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catq.products_by_route(_catalogue(spark, tables_dir))


def generic_pack_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catq.generic_pack_sizes(_catalogue(spark, tables_dir))


def pack_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catq.pack_variants(_catalogue(spark, tables_dir))


def non_bioequivalent_generics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catq.non_bioequivalent_generics(_catalogue(spark, tables_dir))


def availability_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catq.availability_counts(_catalogue(spark, tables_dir))


def pack_size_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catq.pack_size_counts(_catalogue(spark, tables_dir), "single")


def pack_variant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catq.pack_variant_counts(_catalogue(spark, tables_dir))


def code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per presentation code, also exported as CSV."""
    out = catq.code_summary(_catalogue(spark, tables_dir)).persist()
    export_csv(out, f"{new_work_dir(spark, 'code-summary')}/code_summary.csv")
    return out


def mapped_code_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catq.mapped_code_count(_catalogue(spark, tables_dir))


def first_product_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catq.first_product_per_code(_catalogue(spark, tables_dir))


# -------------------------------------------------------- report and history



def _report(spark, tables_dir, level="ccg", limit=1000, with_flags=True):
    t = load_tables(spark, tables_dir)
    cat = cat_ops.catalogue_from(t) if with_flags else None
    return report.savings_report(_sources(t), t.bnf, cat, MONTH, level, limit)


def savings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched buyer-group report (top 1000), also exported as CSV."""
    out = _report(spark, tables_dir).persist()
    export_csv(out, f"{new_work_dir(spark, 'savings-report')}/report.csv")
    return out


def savings_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report savings per tariff category."""
    return opp.savings_breakdown(_report(spark, tables_dir, with_flags=False), "category")


def entity_savings_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows and total per buyer group."""
    return opp.entity_savings_totals(_report(spark, tables_dir, with_flags=False), "pct")


def singleton_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows whose presentation appears only once in the report."""
    rows = opp.singleton_rows(_report(spark, tables_dir, with_flags=False))
    return rows.select("bnf_code", "pct", "bnf_presentation", "possible_savings")


def build_merged_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged month to a month table and read that month back."""
    t = load_tables(spark, tables_dir)
    path = new_work_dir(spark, "merged-months")
    history.write_merged_month(t.prescribing, t.substitutions, MONTH, path)
    table = history.read_merged_months(spark, path)
    return table.select(*merge.MERGED_COLUMNS)


def monthly_savings_history(spark: SparkSession, tables_dir: str, path: str | None = None,
                            run_id: str | None = None) -> DataFrame:
    """Practice savings for every month, stored by month and read back.

    Give ``path`` to keep the table, and a ``run_id`` to resume a stopped run of that name.
    """
    path = path or new_work_dir(spark, "savings-history")
    history.write_savings_history(_sources(load_tables(spark, tables_dir)), path, run_id=run_id)
    return history.read_savings_history(spark, path)


# --------------------------------------------------------------- variation

def off_tariff_generics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return filters.with_date_month(variation.off_tariff_generics(t.prescribing, cat_ops.catalogue_from(t), MONTH))


def price_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return variation.price_variation(t.prescribing, cat_ops.catalogue_from(t), MONTH)


def stable_price_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return variation.stable_price_screen(variation.price_variation(t.prescribing, cat_ops.catalogue_from(t), MONTH))


def ntile_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    rows = variation.off_tariff_generics(t.prescribing, cat_ops.catalogue_from(t), MONTH)
    return variation.ntile_trim(rows).select("bnf_code", "bnf_name", "quantity", "net_cost", "ntile")


def volatile_off_tariff_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return variation.volatile_off_tariff_screen(t.prescribing, cat_ops.catalogue_from(t), MONTH)


def supplier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers behind the volatile off-tariff presentations of the month."""
    t = load_tables(spark, tables_dir)
    cat = cat_ops.catalogue_from(t)
    codes = variation.volatile_off_tariff_screen(t.prescribing, cat, MONTH).select("bnf_code")
    return catq.supplier_counts(cat, codes)


# ------------------------------------------------------------------ trends

def entity_month_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return trends.entity_month_prices(t.prescribing, t.practices)


def monthly_price_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return trends.monthly_price_rank(trends.entity_month_prices(t.prescribing, t.practices))


def rank_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return trends.rank_trend(trends.monthly_price_rank(trends.entity_month_prices(t.prescribing, t.practices)))


def ccg_rank_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    ranks = trends.monthly_price_rank(trends.entity_month_prices(t.prescribing, t.practices))
    return trends.rank_movers(trends.rank_trend(ranks))


def entity_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank history of buyer groups (by default every group and month)."""
    t = load_tables(spark, tables_dir)
    ranks = trends.monthly_price_rank(trends.entity_month_prices(t.prescribing, t.practices))
    return trends.entity_series(ranks)


# ------------------------------------------------------------------- packs

def quantity_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packs.distinct_quantity_factors(load_tables(spark, tables_dir).prescribing)


def pack_size_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packs.pack_size_evidence(load_tables(spark, tables_dir).prescribing, MONTH)


def infer_pack_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packs.infer_pack_size(load_tables(spark, tables_dir).prescribing, MONTH)


def broken_pack_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packs.broken_pack_premium(load_tables(spark, tables_dir).prescribing, MONTH)


def broken_pack_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    premiums = packs.broken_pack_premium(load_tables(spark, tables_dir).prescribing, MONTH)
    return packs.broken_pack_band(premiums, 0, 30)


def premium_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    premiums = packs.broken_pack_premium(load_tables(spark, tables_dir).prescribing, MONTH)
    return packs.premium_regression(premiums)


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packs.price_outliers(load_tables(spark, tables_dir).prescribing, MONTH)


def below_min_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return packs.below_min_pack(t.prescribing, t.substitutions, cat_ops.catalogue_from(t), MONTH)


# ----------------------------------------------------------- distributions

def price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return distributions.price_spread(t.prescribing, t.substitutions, MONTH)


def unit_price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return distributions.unit_price_histogram(t.prescribing, t.substitutions, MONTH)


def approx_unit_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.approx_unit_price_quartiles(load_tables(spark, tables_dir).prescribing)


# ------------------------------------------------------------------ audits

def suspect_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.suspect_quantities(load_tables(spark, tables_dir).prescribing, MONTH)


def cheapest_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.cheapest_brand(_sources(load_tables(spark, tables_dir)), MONTH)


def single_supplier_hikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return audits.single_supplier_hikes(t.prescribing, cat_ops.catalogue_from(t))


def savings_decay_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponential decay of total practice savings against the minimum threshold."""
    return opp.decay_fit(opp.threshold_sweep(_practice_savings(spark, tables_dir)))


def persistent_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more consecutive months in which a practice could save on a code."""
    path = new_work_dir(spark, "savings-history")
    history.write_savings_history(_sources(load_tables(spark, tables_dir)), path)
    return opp.persistent_savings(history.read_savings_history(spark, path))


def broken_pack_premium_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code, the distribution of premium per broken unit for the month (packs of 30)."""
    premiums = packs.broken_pack_premium(load_tables(spark, tables_dir).prescribing, MONTH)
    return packs.premium_histogram(premiums)


def monthly_savings_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Savings per month and buyer group over every month of the facts."""
    path = new_work_dir(spark, "savings-history")
    history.write_savings_history(_sources(load_tables(spark, tables_dir)), path)
    return opp.monthly_savings_totals(history.read_savings_history(spark, path))


# ------------------------------------------------------- advice and coverage

def switch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products each buyer group should switch to which cheaper equivalents."""
    t = load_tables(spark, tables_dir)
    return switches.switch_plan(_sources(t), t.bnf, MONTH)


def savings_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each month's savings exist, per buyer group."""
    return switches.savings_causes(_sources(load_tables(spark, tables_dir)))


def switches_made(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What buyer groups' changed choices save compared with a year before."""
    return switches.switches_made(_sources(load_tables(spark, tables_dir)))


def savings_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much spending the savings analysis covers, and why the rest is left out."""
    t = load_tables(spark, tables_dir)
    return coverage.savings_coverage(t.prescribing, t.substitutions, t.practices)


def spend_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each buyer group's spending changed from month to month."""
    return coverage.spend_change_drivers(load_tables(spark, tables_dir).prescribing)


def off_tariff_overcharging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every month, volatile off-tariff codes, what practices overpay on them, and their suppliers."""
    t = load_tables(spark, tables_dir)
    return variation.off_tariff_overcharging(_sources(t), cat_ops.catalogue_from(t))


def uncoded_equivalents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Savings on products that only the dictionary groups together."""
    t = load_tables(spark, tables_dir)
    return sv.uncoded_equivalents(_sources(t), cat_ops.catalogue_from(t), MONTH)


def ccg_savings_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer group, total savings by minimum saving, with a fitted decay curve."""
    return opp.savings_curves(_practice_savings(spark, tables_dir))


def report_savings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched buyer-group report of every month, also exported as one CSV per month."""
    t = load_tables(spark, tables_dir)
    path = new_work_dir(spark, "savings-history")
    history.write_savings_history(_sources(t), path)
    rows = report.report_by_month(history.read_savings_history(spark, path), t.bnf, t.substitutions, cat_ops.catalogue_from(t))
    stored = materialize(rows, "monthly-report")
    report.export_months(stored, new_work_dir(spark, "monthly-reports"))
    return stored.orderBy("month", F.desc("possible_savings"), "pct", "bnf_code")


def tariff_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's median prices lie outside the tariff snapshot."""
    t = load_tables(spark, tables_dir)
    return distributions.tariff_check(t.prescribing, t.tariff, t.vmpp)
