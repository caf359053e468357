"""dosewise: unit-price benchmarking for prescribing data on Apache Spark.

The library compares what buyers (GP practices and their buyer groups) pay per
unit for clinically equivalent medicines, finds an achievable low price for each
generic presentation and ranks what every buyer could save. It also derives a
flagged product table from the product dictionary, screens off-tariff generics
for unusual price variation, tracks monthly price rankings and analyses pack
sizes. Every operator is a DataFrame transformation that Spark plans and runs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
