"""Small hand-built inputs with known answers."""

import datetime as dt
import math

from pyspark.sql import types as T

FACT_SCHEMA = T.StructType([
    T.StructField("area", T.StringType()),
    T.StructField("pct", T.StringType()),
    T.StructField("practice", T.StringType()),
    T.StructField("bnf_code", T.StringType()),
    T.StructField("bnf_name", T.StringType()),
    T.StructField("items", T.LongType()),
    T.StructField("net_cost", T.DoubleType()),
    T.StructField("actual_cost", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("month", T.TimestampNTZType()),
])

AUG = dt.datetime(2016, 8, 1)


def savings_fixture_rows():
    """Drug A (brand, generic and a code merged into the generic) costs 10 a unit
    at Y02566 and 100 at C88087; drug B costs 50 and 100."""
    rows = []
    for practice, cost in (("Y02566", 10.0), ("C88087", 100.0)):
        for _ in range(8):
            rows.append((None, "A", practice, "040702040BIACAM", "Drug A", 1, cost, cost, 1, AUG))
        rows.append((None, "A", practice, "040702040AAAMAM", "Drug A", 1, cost, cost, 1, AUG))
        rows.append((None, "A", practice, "XXXXXXXXXXXXXXX", "Drug A", 1, cost, cost, 1, AUG))
    rows.append((None, "A", "Y02566", "040702040BJAAAG", "Drug B", 1, 50.0, 50.0, 1, AUG))
    rows.append((None, "A", "C88087", "040702040BJAAAG", "Drug B", 1, 100.0, 100.0, 1, AUG))
    return rows


def savings_sources(spark):
    from dosewise.operators.savings import SavingsSources

    facts = spark.createDataFrame(savings_fixture_rows(), FACT_SCHEMA)
    practices = spark.createDataFrame([("Y02566", "p1", 4, "A"), ("C88087", "p2", 4, "A")],
                                      "code string, name string, setting int, ccg_id string")
    subs = spark.createDataFrame(
        [(1, "040702040AAAMAM", "XXXXXXXXXXXXXXX", "Y", "Tablet", "Capsule")],
        "row_id long, source_code string, code_to_merge string, really_equivalent string, "
        "formulation string, alternative_formulation string")
    tariff = spark.createDataFrame([("040702040AAAMAM", "A", 1, 100)],
                                   "bnf_code string, category string, vppid long, price_pence long")
    return SavingsSources(facts, practices, subs, tariff)


def linear_percentile(values: list[float], q: float) -> float | None:
    """Plain-Python percentile at position q * (n - 1), interpolated."""
    v = sorted(values)
    if not v:
        return None
    at = q * (len(v) - 1)
    lo, hi = math.floor(at), math.ceil(at)
    return v[lo] + (v[hi] - v[lo]) * (at - lo)
