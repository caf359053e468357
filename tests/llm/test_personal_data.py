"""Spans of personal data against Python's own regular expressions."""

import hashlib
import random
import re

import numpy as np
import pytest

from dosewise.llm.personal_data import BASE_PATTERNS, boost, find_personal_data, fit_redaction, listed

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


@pytest.fixture(scope="module")
def model(spark):
    return fit_redaction(spark, 1500)


def test_fixed_rules_equal_plain_search(spark, model):
    """Invented addresses and numbers, cut and glued together at random."""
    rng = random.Random(8)
    pieces = ["a.b@c.de", "_x@y.z", "@", "1.2.3.4", ".5.6.7.8", "0255.1.1.300", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (202) 555-0143",
              "+", "-", " ", "é", "😀", "7", "00", "word", ".", "+44 20 7946 0958.", "(", "\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(400)]
    texts += [None, "", "9" * 50_000, "a" * 50_000 + "@", "x@a" + ".b" * 20_000, "+1" + " " * 9000, "1." * 9000]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model)
    got = dict(found.select("doc_id", listed(list(BASE_PATTERNS))).collect())
    assert got == {i: plain_spans(text) for i, text in enumerate(texts)}


def test_trees_add_secrets_and_leave_plain_numbers(spark, model):
    """Made-up credentials."""
    token = hashlib.sha1(b"made up").hexdigest()
    texts = [f'here token = "{token}" ends', "password=ab12cd34ef56ab78cd", "released as version 2-0 in 2024-01-02", "ordinary words only",
             "call 202-555-0143 now"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model)
    spans = {r.doc_id: [x.hit for x in [*r.secret, *r.number]] for r in found.collect()}
    assert spans == {0: [token], 1: ["ab12cd34ef56ab78cd"], 2: [], 3: [], 4: ["202-555-0143"]}


def test_what_a_credential_word_sets_is_proposed(spark, model):
    """Made-up credentials without digits or of few characters, and plain prose about passwords."""
    texts = ["password=hunter2 x", "my password: correcthorsebattery", "token = abcdefghijklmnop", 'PWD="s3cr!et#9", next', "a token of gratitude",
             "the password and the key were lost"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model)
    spans = {r.doc_id: [x.hit for x in r.secret] for r in found.collect()}
    assert spans == {0: ["hunter2"], 1: ["correcthorsebattery"], 2: ["abcdefghijklmnop"], 3: ["s3cr!et#9"], 4: [], 5: []}


def test_text_with_very_many_matches(spark, model):
    text = "a@b.c 1.2.3.4 777 " * 20_000
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id int, text string"), model).collect()[0]
    assert [(x.start, x.end) for x in row.email] == [(18 * i, 18 * i + 5) for i in range(20_000)]
    assert [(x.start, x.end) for x in row.ip] == [(18 * i + 6, 18 * i + 13) for i in range(20_000)]


def test_sql_form_of_the_trees_gives_their_margins(spark):
    rng = np.random.default_rng(2)
    x = rng.random((300, 3))
    model = boost(x, ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float))
    rows = spark.createDataFrame(x.tolist(), "a double, b double, c double").selectExpr(model.sql(["a", "b", "c"])).collect()
    assert np.allclose([r[0] for r in rows], model.margins(x))


def test_empty_table(spark, model):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
