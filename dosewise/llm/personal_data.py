"""Personal data: generated candidates, boosted trees, calibrated thresholds.

Everything that touches documents is a column expression.

* Fixed rules find e-mail addresses, network addresses, payment cards and phone
  numbers. Their spans always count.
* Two generous generators propose further spans, which may overlap: what a credential
  word sets and long mixed tokens; long digit groups. Boosted trees score each by its format and by the
  words before it; spans above the calibrated threshold are added as ``secret`` and
  ``number``. Where two of them overlap, the token is kept.

The trees are fitted on the driver on a fixed number of invented snippets and then
written out as CASE expressions.

Spans are in code points, end exclusive. Defined results: null and empty texts have
no spans; repeated rows are searched alike; extra columns are ignored.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT = 24
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# A match starts where a run of its first characters starts, or where the last match ended. Possessive
# quantifiers find the same matches as greedy ones here, in linear time and without recursion.
BASE_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    # A run of fewer than 16 digits can't be a card, so only longer ones are taken up, from their first digit on.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
CREDENTIAL = "(?:password|passwd|pwd|secret|token|key|auth)"
EXTRA_PATTERNS = {
    # Whatever a credential word sets, and long tokens with a digit anywhere.
    "secret": rf"(?<=[=:\x20\x22])(?<=(?i:{CREDENTIAL})[\x20\x22]{{0,2}}[=:][\x20\x22]{{0,2}})[!-~&&[^\x22,;]]{{4,}}+"
              r"|(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{12,}+",
    "number": r"(?<![0-9])[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+",
}


CHUNK = 256


def _matches(text: str, pattern: str) -> str:
    """SQL: all matches as structs of start, end, the match and what stands before it.

    Appending to an array copies it. So matches are placed in chunks, and only whole chunks are appended to the rest,
    which keeps the time close to linear in their number. ``transform`` over one element gives a value a name.
    """
    pattern = pattern.replace("\\", "\\\\").replace("'", "\\'")
    span = "struct<start: int, end: int, hit: string, context: string>"
    chunk = f"""aggregate(slice(found, {CHUNK} * k + 1, {CHUNK}), named_struct('at', all.at, 'spans', cast(array() as array<{span}>)),
        (s, x) -> if(x['1'] is null, s, named_struct('at', s.at + length(x['0']) + length(x['1']), 'spans',
            concat(s.spans, array(named_struct('start', s.at + length(x['0']), 'end', s.at + length(x['0']) + length(x['1']),
                'hit', x['1'], 'context', lower(right(x['0'], {CONTEXT}))))))))"""
    return f"""transform(array(arrays_zip(split({text}, '{pattern}', -1), regexp_extract_all({text}, '{pattern}', 0))), found ->
        aggregate(sequence(0, (size(found) - 1) div {CHUNK}), named_struct('at', 0, 'chunks', cast(array() as array<array<{span}>>)),
            (all, k) -> transform(array({chunk}), c -> named_struct('at', c.at, 'chunks', concat(all.chunks, array(c.spans))))[0],
            all -> flatten(all.chunks)))[0]"""


_DIGITS = "regexp_replace(x.hit, '[^0-9]', '')"
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (sum, i) -> sum +
    if(i % 2 = 1, int(substr({_DIGITS}, -i, 1)), int(substr('0246813579', int(substr({_DIGITS}, -i, 1)) + 1, 1)))) % 10 = 0"""
CHECKS = {
    "email": "true",
    "ip": f"x.hit rlike '^{_BYTE}(?:[.]{_BYTE}){{3}}$'",
    "card": f"if(length({_DIGITS}) between 16 and 19, {_LUHN}, false)",
    "phone": f"length({_DIGITS}) between 8 and 15",
}

# Format and context of a candidate ``x``.
FEATURES = [
    "length(x.hit)",
    f"length({_DIGITS}) / length(x.hit)",
    "length(regexp_replace(x.hit, '[^A-Z]', '')) / length(x.hit)",
    "length(regexp_replace(x.hit, '[^a-z]', '')) / length(x.hit)",
    "length(regexp_replace(x.hit, '[A-Za-z0-9]', '')) / length(x.hit)",
    "size(array_distinct(split(x.hit, ''))) / length(x.hit)",
    f"int(x.context rlike '{CREDENTIAL}[^a-z]*$')",
    "int(x.context rlike '(?:phone|tel|mobile|call|fax|ssn|passport|account|iban)[^a-z]*$')",
    "int(x.context rlike '(?:version|order|page|build|isbn|year|no|id)[^a-z]*$')",
    "int(x.context rlike '[=:\"][ ]?\"?$')",
]


@dataclass
class BoostedTrees:
    """Trees of two levels: (feature, cut, then left and right (feature, cut, low, high)), summed from ``base``."""

    base: float
    trees: list[tuple]
    threshold: float = 0.0

    def margins(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for feature, cut, *sides in self.trees:
            left = x[:, feature] < cut
            for mine, (f, c, low, high) in zip((left, ~left), sides):
                total += np.where(mine, np.where(x[:, f] < c, low, high), 0.0)
        return total

    def sql(self, features: list[str]) -> str:
        def leaf(side):
            f, c, low, high = side
            return f"if({features[f]} < {c!r}D, {low!r}D, {high!r}D)"

        return " + ".join([f"{self.base!r}D"] + [f"if({features[f]} < {c!r}D, {leaf(a)}, {leaf(b)})" for f, c, a, b in self.trees])


def _best_cut(x: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Feature and cut with the highest gain in the second-order loss."""
    best = (-1.0, 0, 0.0)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for cut in (values[1:] + values[:-1]) / 2 if len(values) < 40 else np.quantile(values, np.linspace(0.03, 0.97, 32)):
            left = x[:, feature] < cut
            gain = sum(slope[m].sum() ** 2 / (weight[m].sum() + 1) for m in (left, ~left))
            best = max(best, (float(gain), feature, float(cut)))
    return best[1], best[2]


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 20, rate: float = 0.5) -> BoostedTrees:
    """Gradient boosting with logistic loss. A third of the rows is kept to calibrate the threshold: the lowest
    margin, zero at least, at which 99 of 100 accepted rows are personal."""
    held = np.random.default_rng(1).permutation(len(x)) % 3 == 0
    model = BoostedTrees(0.0, [])
    fit_x, fit_y = x[~held], y[~held]
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-model.margins(fit_x)))
        slope, weight = fit_y - p, p * (1 - p)
        feature, cut = _best_cut(fit_x, slope, weight)
        left, sides = fit_x[:, feature] < cut, []
        for mine in (left, ~left):
            f, c = _best_cut(fit_x[mine], slope[mine], weight[mine]) if mine.any() else (0, 0.0)
            low = fit_x[:, f] < c
            sides.append((f, c, *(float(rate * slope[mine & m].sum() / (weight[mine & m].sum() + 1)) for m in (low, ~low))))
        model.trees.append((feature, cut, *sides))
    margins, truth = model.margins(x[held]), y[held]
    order = np.argsort(-margins)
    precision = np.cumsum(truth[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(precision >= 0.99)
    model.threshold = max(0.0, float(margins[order][good[-1]])) if len(good) else float("inf")
    return model


def snippets(count: int = 3000, seed: int = 3) -> list[tuple[str, str, int]]:
    """Invented training examples: what stands before a candidate, the candidate, and 1 if it is personal."""
    rng = random.Random(seed)

    def draw(letters: str, low: int, high: int) -> str:
        return "".join(rng.choices(letters, k=rng.randint(low, high)))

    digits, lower = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    capitals = lower.upper()

    def phone() -> str:
        return rng.choice(["{}-{}-{}", "({}) {}-{}", "{} {} {}", "{}.{}.{}"]).format(draw(digits, 3, 3), draw(digits, 3, 3), draw(digits, 4, 4)).lstrip("(")

    kinds = [
        (lambda: rng.choice(["password=", "token = \"", "secret: ", "api_key=", "pwd: "]), lambda: draw("0123456789abcdef", 12, 40), 1),
        (lambda: rng.choice(["", "key ", "the "]), lambda: draw(capitals, 4, 4) + draw(capitals + digits, 14, 18) + "7", 1),
        (lambda: rng.choice(["auth=", "token: ", "key = "]), lambda: draw(lower + capitals + digits + "_-", 20, 44) + "4", 1),
        (lambda: rng.choice(["password=", "password: ", "token = ", "secret: ", "pwd=", "auth: "]),
         lambda: draw(lower, 4, 9) + rng.choice([draw(digits, 1, 4), draw(lower, 4, 14), "!" + draw(digits, 1, 3)]), 1),
        (lambda: rng.choice(["the ", "key ", "a secret ", "password and ", "token of "]), lambda: draw(lower, 12, 18) + draw(digits, 1, 1), 0),
        (lambda: rng.choice(["key: ", "the key: ", "secret: ", "token: "]), lambda: draw(lower, 4, 6), 0),
        (lambda: rng.choice(["phone ", "tel. ", "call ", "mobile: "]), phone, 1),
        (lambda: rng.choice(["ssn ", "passport ", "account "]), lambda: f"{draw(digits, 3, 3)}-{draw(digits, 2, 2)}-{draw(digits, 4, 4)}", 1),
        (lambda: rng.choice(["version ", "build ", "id ", "and "]), lambda: f"{draw(lower, 5, 9)}-{draw(lower, 4, 8)}-{draw(digits, 1, 3)}", 0),
        (lambda: rng.choice(["in ", "on ", "page ", "order "]), lambda: f"{rng.randint(1900, 2030)}-{draw('01', 2, 2)}-{draw('012', 2, 2)}", 0),
        (lambda: rng.choice(["order no ", "isbn ", "about ", "id "]), lambda: draw(digits, 7, 13), 0),
        (lambda: rng.choice(["the ", "of ", "see "]), lambda: draw(lower, 12, 22) + draw(digits, 1, 2), 0),
    ]
    out = []
    for i in range(count):
        before, hit, label = kinds[i % len(kinds)]
        out.append((draw(lower, 2, 9) + " " + before(), hit(), label))
    return out


def fit_redaction(spark: SparkSession, count: int = 3000) -> BoostedTrees:
    """Trees for the proposed spans, from ``count`` invented snippets."""
    examples = spark.createDataFrame(snippets(count), "context string, hit string, label int")
    table = examples.select(F.struct("context", "hit").alias("x"), "label").selectExpr("label", *[
        f"double({feature}) as f{i}" for i, feature in enumerate(FEATURES)])
    rows = np.array([tuple(row) for row in table.collect()], float)
    return boost(rows[:, 1:], rows[:, 0])


def find_personal_data(documents: DataFrame, model: BoostedTrees, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id and, for each kind, an array of its spans (start, end, hit, context)."""
    rows = documents.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    rows = rows.withColumn("_digits", F.col("_text").rlike("[0-9]"))
    found = {}
    for kind, pattern in (BASE_PATTERNS | EXTRA_PATTERNS).items():
        needs = "_digits OR contains(_text, '=') OR contains(_text, ':')" if kind == "secret" else "_digits" if kind not in NEEDS else f"contains(_text, '{NEEDS[kind]}')" + " AND _digits" * (kind != "email")
        found[kind] = F.expr(f"if({needs}, {_matches('_text', pattern)}, array())")
    rows = rows.select(id_column, *[column.alias(kind) for kind, column in found.items()])
    values = ", ".join(f"double({feature})" for feature in FEATURES)
    rows = rows.select(id_column, *BASE_PATTERNS, *[F.expr(
        f"transform({kind}, x -> named_struct('start', x.start, 'end', x.end, 'hit', x.hit, 'context', x.context, 'f', array({values})))"
    ).alias(kind) for kind in EXTRA_PATTERNS])
    accepted = f"{model.sql([f'x.f[{i}]' for i in range(len(FEATURES))])} >= {model.threshold!r}D" if np.isfinite(model.threshold) else "false"
    checks = CHECKS | {kind: accepted for kind in EXTRA_PATTERNS}
    rows = rows.select(id_column, *[F.expr(f"filter({kind}, x -> {check})").alias(kind) for kind, check in checks.items()])

    def apart(kind: str, others: list[str]) -> Column:
        overlaps = " OR ".join(f"exists({other}, y -> y.start < x.end AND x.start < y.end)" for other in others)
        return F.expr(f"filter({kind}, x -> NOT ({overlaps}))").alias(kind)

    base = list(BASE_PATTERNS)
    rows = rows.select(id_column, *base, apart("secret", base), "number")
    return rows.select(id_column, *base, "secret", apart("number", [*base, "secret"]))


def listed(kinds: list[str]) -> Column:
    """All spans of ``kinds`` as kind:start:end, comma-joined, in the order given and then by start."""
    parts = [f"transform({kind}, x -> concat('{kind}:', x.start, ':', x.end))" for kind in kinds]
    return F.expr(f"array_join(concat({', '.join(parts)}), ',')")
