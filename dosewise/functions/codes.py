"""Presentation-code rules.

A presentation code is read by position: characters 1-9 name the chemical,
10-11 the product (``AA`` is the generic), 12-13 the form and 14-15 the generic
equivalent (``A0`` means there is none).
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes left out of savings comparisons, as case-sensitive LIKE patterns.
# Brands that may not be bioequivalent; codes marked equivalent that cannot be
# substituted; codes whose quantity means different things; unspecified
# products. One pattern is 16 characters long and so never matches; it stays as
# written.
EXCLUDED_CODE_PATTERNS = (
    "0302000C0____BE", "0302000C0____BF", "0302000C0____BH", "0302000C0____BG",
    "0904010H0%", "1311070S0A____AA", "1311020L0____BS",
    "0301020S0____AA", "190700000BBCJA0", "0604011L0BGAAAH", "1502010J0____BY",
    "0107010S0AAAGAG",
    "060106000BBAAA0", "190201000AABJBJ", "190201000AABKBK", "190201000AABLBL",
    "190201000AABMBM", "190201000AABNBN", "190202000AAADAD",
)

# Chemicals whose codes ending in 'A0' still get a generic code: the glucose
# and urine testing reagents, which are compared across all their products.
GENERIC_EXCEPTION_CHEMICALS = ("0601060U0", "0601060D0")

# Names for the two combined reagent codes, which the names table lacks.
EXTRA_PRESENTATION_NAMES = (
    ("0601060D0AAA0A0", "Glucose Blood Testing Reagents", "Glucose Blood Testing Reagents"),
    ("0601060U0AAA0A0", "Urine Testing Reagents", "Urine Testing Reagents"),
)

GENERIC = "generic_presentation"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def generic_code(code: str | Column = "bnf_code") -> Column:
    """The generic-equivalent code: chemical, 'AA', then characters 14-15 twice.

    Null unless the code without trailing spaces is exactly 15 characters and it
    has a generic equivalent (characters 14-15 not 'A0'), or it belongs to one of
    the excepted reagent chemicals. Applying it to its own result is a no-op.
    """
    c = _col(code)
    suffix = F.substring(c, 14, 2)
    chemical = F.substring(c, 1, 9)
    eligible = (F.length(F.rtrim(c)) == 15) & (
        (suffix != F.lit("A0")) | chemical.isin(*GENERIC_EXCEPTION_CHEMICALS))
    return F.when(eligible, F.concat(chemical, F.lit("AA"), suffix, suffix))


def like_any(code: str | Column, patterns) -> Column:
    c = _col(code)
    return reduce(lambda acc, p: acc | _like(c, p), patterns[1:], _like(c, patterns[0]))


def _like(c: Column, pattern: str) -> Column:
    """LIKE. A single gap of underscores is written as ``%`` and a length, which need no regular expression."""
    head, *tail = re.split("_+", pattern)
    if len(tail) != 1 or "%" in pattern or "\\" in pattern:
        return c.like(pattern)
    return c.like(f"{head}%{tail[0]}") & (F.length(c) == len(pattern))


def comparable_code(code: str | Column = "bnf_code", patterns=EXCLUDED_CODE_PATTERNS) -> Column:
    """True for codes of at least 15 characters that match no exclusion pattern."""
    c = _col(code)
    keep = F.length(F.rtrim(c)) >= 15
    if patterns:
        keep = keep & ~like_any(c, tuple(patterns))
    return keep


def strip_ws(value: str | Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) from both ends."""
    return F.regexp_replace(_col(value), r"^\s+|\s+$", "")
