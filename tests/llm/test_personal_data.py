"""Personal data is found and masked as plain patterns find it; all items here are made up."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from culturelake.llm.personal_data import PLAIN_KINDS, find_personal_data, mask_personal_data, personal_data


def plain_spans(text):
    """Every item of the plain kinds, by one pattern each."""

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    found = [(kind, m.start(), m.end()) for kind, (pattern, fits) in patterns.items() for m in re.finditer(pattern, text) if fits(m)]
    return sorted(found, key=lambda s: (s[1], PLAIN_KINDS.index(s[0])))


def random_texts(count):
    random = np.random.default_rng(4)
    parts = ["@", ".", "+", "-", " ", "a", "é", "1", "25", "(", ")", "://", "1.2.3.4", "4111 1111 1111 1111", "x@y.z", "+1 (555) 555-12"]
    return ["".join(random.choice(parts, random.integers(0, 25))) for _ in range(count)]


def test_plain_kinds_equal_patterns(spark):
    texts = [*random_texts(3000), None, "", "", "9" * 2000, "0." * 2000, "a" * 2000 + "@b.c", "0" * 5000 + ".0.0.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit("a column with the result's name"))
    found = find_personal_data(docs)
    assert found.columns == ["doc_id", "text", "spans"]
    for row in found.collect():
        assert [tuple(s) for s in row.spans if s.kind in PLAIN_KINDS] == plain_spans(row.text or "")


def test_announced_items_are_masked(spark):
    texts = {
        "IBAN DE89 3704 0044 0532 0130 00 AND more": "IBAN [account] AND more",
        "password=ab12cd34ef, then": "password=[account], then",
        'API_KEY: "0f0f0f0f0f0f"': 'API_KEY: "[account]"',
        "at https://ann:pw1@host.org/x, ok": "at [login], ok",
        "é me@mail.org é": "é [email] é",
        "the token was lost; see https://example.org": "the token was lost; see https://example.org",
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.text for r in mask_personal_data(docs).collect()] == list(texts.values())


def test_report_digests_plain_spans(spark, tmp_path):
    texts = [*random_texts(200), None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in personal_data(spark, str(tmp_path)).collect()}
    for key, text in enumerate(texts):
        spans = plain_spans(text or "")
        assert rows[key].base_sha256 == hashlib.sha256(",".join(f"{k}:{s}:{e}" for k, s, e in spans).encode()).hexdigest()
        assert [rows[key][f"n_{kind}"] for kind in PLAIN_KINDS] == [sum(s[0] == kind for s in spans) for kind in PLAIN_KINDS]
