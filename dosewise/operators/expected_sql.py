"""Expected results in SQL (DuckDB dialect) for several queries.

Each query's SQL is a chain of fragments from the ``sql`` folder beside this
module: shared CTEs first, then the final SELECT. Tests run the chain on DuckDB
over the same tables and compare it with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_SAVINGS = ("accepted_pairs", "comparable_rows", "practice_decile", "practice_savings")

_ROWS = ("accepted_pairs", "comparable_rows")
_TOP = _SAVINGS + ("top_rows",)
_PRODUCTS = ("products",)
_OFF = ("products", "off_tariff")
_ALL_MONTHS = ("accepted_pairs", "classified_rows")
_SWITCHES = _ALL_MONTHS + ("switch_rows",)

CHAINS = {
    "scan_month": ("scan_month",),
    "generic_code": ("generic_code",),
    "exclude_codes": ("exclude_codes",),
    "standard_practice_rows": ("standard_practice_rows",),
    "top_savings_rows": _TOP + ("top_savings_rows",),
    "top_savings_sum": _TOP + ("top_savings_sum",),
    "presentations_in_top_n": _TOP + ("presentations_in_top_n",),
    "savings_at_minimum": _SAVINGS + ("savings_at_minimum",),
    "threshold_sweep": _SAVINGS + ("threshold_sweep",),
    "total_savings": _SAVINGS + ("total_savings",),
    "cheapest_brand": _ROWS + ("cheapest_brand",),
    "entity_month_prices": ("entity_month_prices",),
    "monthly_price_rank": ("monthly_price_rank",),
    "rank_trend": ("rank_trend",),
    "broken_pack_premium": ("broken_pack_premium",),
    "price_outliers": ("price_outliers",),
    "quantity_factors": ("quantity_factors",),
    "pack_size_evidence": ("pack_size_evidence",),
    "valid_brands": _PRODUCTS + ("valid_brands",),
    "valid_generics": _PRODUCTS + ("valid_generics",),
    "product_amp_bridge": _PRODUCTS + ("product_amp_bridge",),
    "branded_generics": _PRODUCTS + ("branded_generics",),
    "apply_crosswalk": _PRODUCTS + ("apply_crosswalk",),
    "resolve_availability": _PRODUCTS + ("resolve_availability",),
    "tariff_category": _PRODUCTS + ("tariff_category",),
    "any_pack_flags": _PRODUCTS + ("any_pack_flags",),
    "special_container_flag": _PRODUCTS + ("special_container_flag",),
    "off_tariff_generics": _OFF + ("off_tariff_generics",),
    "price_variation": _OFF + ("price_variation",),
    "first_product_per_code": _PRODUCTS + ("first_product_per_code",),
    "single_supplier_hikes": _PRODUCTS + ("single_supplier_hikes",),
    "all_packs_schedule_flag": _PRODUCTS + ("all_packs_schedule_flag",),
    "broken_bulk_flag": _PRODUCTS + ("broken_bulk_flag",),
    "non_bioequivalence_flag": _PRODUCTS + ("non_bioequivalence_flag",),
    "controlled_category": _PRODUCTS + ("controlled_category",),
    "imported_flag": _PRODUCTS + ("imported_flag",),
    "assorted_flavours": _PRODUCTS + ("assorted_flavours",),
    "special_container_packs": _PRODUCTS + ("special_container_packs",),
    "products_by_route": _PRODUCTS + ("products_by_route",),
    "generic_pack_sizes": _PRODUCTS + ("generic_pack_sizes",),
    "pack_variants": _PRODUCTS + ("pack_variants",),
    "pack_variant_counts": _PRODUCTS + ("pack_variant_counts",),
    "non_bioequivalent_generics": _PRODUCTS + ("non_bioequivalent_generics",),
    "availability_counts": _PRODUCTS + ("availability_counts",),
    "mapped_code_count": _PRODUCTS + ("mapped_code_count",),
    "pack_size_counts": _PRODUCTS + ("pack_size_counts",),
    "code_summary": _PRODUCTS + ("code_summary",),
    "below_min_pack": ("accepted_pairs", "products_tail", "below_min_pack"),
    "product_flags_by_code": _PRODUCTS + ("product_flags_by_code",),
    "ntile_trim": _OFF + ("ntile", "ntile_trim"),
    "volatile_off_tariff_screen": _OFF + ("ntile", "volatile_off_tariff_screen"),
    "stable_price_screen": _OFF + ("stable_price_screen",),
    "price_spread": _ROWS + ("price_spread",),
    "unit_price_histogram": _ROWS + ("unit_price_histogram",),
    "broken_pack_band": ("broken_pack_band",),
    "premium_regression": ("premium_regression",),
    "suspect_quantities": ("suspect_quantities",),
    "ccg_rank_movers": ("ccg_rank_movers",),
    "entity_series": ("entity_series",),
    "top_entities": _TOP + ("top_entities",),
    "savings_for_entity": _ROWS + ("savings_for_entity",),
    "describe_top_savings": _SAVINGS + ("top10_sums", "describe_top_savings"),
    "quantile_trim": _SAVINGS + ("top10_sums", "quantile_trim"),
    "savings_breakdown": _SAVINGS + ("report", "savings_breakdown"),
    "entity_savings_totals": _SAVINGS + ("report", "entity_savings_totals"),
    "singleton_savings": _SAVINGS + ("report", "singleton_savings"),
    "resolve_substitutions": ("accepted_pairs", "resolve_substitutions"),
    "decile_benchmark": ("accepted_pairs", "comparable_rows", "practice_decile", "decile_benchmark"),
    "row_decile_benchmark": ("accepted_pairs", "comparable_rows", "row_decile_benchmark"),
    "savings_by_practice": _SAVINGS + ("savings_by_practice",),
    "savings_by_ccg": _SAVINGS + ("savings_by_ccg",),
    "savings_by_product": _SAVINGS + ("savings_by_product",),
    "switch_plan": _SWITCHES + ("switch_plan",),
    "savings_causes": _SWITCHES + ("savings_causes",),
    "switches_made": _ALL_MONTHS + ("switches_made",),
    "savings_coverage": _ALL_MONTHS + ("savings_coverage",),
    "off_tariff_overcharging": _ALL_MONTHS + ("month_benchmarks", "products_tail", "off_tariff_overcharging"),
    "uncoded_equivalents": _ALL_MONTHS + ("products_tail", "uncoded_equivalents"),
    "tariff_check": ("tariff_check",),
    "spend_change_drivers": ("spend_change_drivers",),
}


def expected_sql(name: str) -> str:
    """The full SQL statement for ``name``."""
    return "\n".join((SQL_DIR / f"{part}.sql").read_text() for part in CHAINS[name])


def names() -> list[str]:
    return sorted(CHAINS)
