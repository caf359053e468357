"""Multi-step jobs: the enriched savings report, the monthly savings history
and the product-dictionary load."""
