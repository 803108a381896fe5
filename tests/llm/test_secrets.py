"""Secrets found by Spark against Python's regular expressions.  All credentials are made up for the tests."""

import random
import re
import string
from hashlib import sha256

from patronage.llm.secrets import redact_secrets, secret_report

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = (("assign", ASSIGN, 1, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24))


def plain_spans(text):
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, regex, group, least) in enumerate(KINDS)
        for m in re.finditer(regex, text or "") if len(m[group]) >= least
    ]
    return sorted(found)


def texts():
    draw = random.Random(4)
    pieces = [
        "Password: hunter22", "token='abc'", 'api_key = "x/y+z_0=="', "APIKEY:abcdef", "AKIA" + "B7" * 8, "AKIA" + "B7" * 7,
        "0123456789abcdef" * 2, "deadbeef", "é😀", "secret=" + "a1" * 20, "\n", "passwd:=nothing", " and words ",
    ]
    made = [" ".join(draw.choices(pieces, k=draw.randrange(1, 9))) for _ in range(150)]
    return [*made, None, "", "AKIA" + "Q" * 40, "word " * 100_000 + "token: abcdefgh"]


def test_spans_equal_plain_search(spark):
    rows = list(enumerate(texts()))
    found = {r["doc_id"]: r for r in secret_report(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    for i, text in rows:
        spans = plain_spans(text)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert found[i]["base_sha256"] == sha256(joined.encode()).hexdigest(), text
        assert [found[i][f"n_{k}"] for k, *_ in KINDS] == [sum(s[3] == k for s in spans) for k, *_ in KINDS]


def test_random_strings_are_found_and_masked(spark):
    draw = random.Random(9)
    key = "".join(draw.sample(string.ascii_letters + string.digits, 40))
    rows = [(1, f"use {key} now", 0, "own"), (2, "an ordinary sentence about internationalization", 5, "own"), (3, None, None, "own"), (1, "", 0, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, _text string").withColumnRenamed("doc_id", "_secrets")
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns
    assert sorted(clean.collect(), key=str) == sorted(
        [(1, "use [REDACTED] now", 18, "own"), (2, rows[1][1], 5, "own"), (3, None, None, "own"), (1, "", 0, "own")], key=str)
    assert redact_secrets(docs.limit(0)).count() == 0
