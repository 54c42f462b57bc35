"""Personal data against plain patterns. All addresses and numbers are made up for these tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from farebox.llm.personal_data import find_personal_data, luhn, mask, personal_data

PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(re.sub("[^0-9]", "", s)) <= 19 and luhn(re.sub("[^0-9]", "", s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
}
TEXTS = [
    "Write to jo.doe+x@mail-3.example.com, or a@b@c.de, @x.y, a@b. and é.z@x.org.", "10.0.0.1 and 1.2.3.4.5.6.7.8.9 and 300.1.1.1 0001.0.0.0",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111 and 1 2 3 4 5 6 7 8 9 0 1 2 3 4", "+33 (0)1 23.45.67.89- or +1 2 or +1-800-555-0199+44 20 7946 0958",
    "", "@", "+", "1" * 5000, "+1 " + "-" * 500, "a" * 3000 + "@" * 50, "é" * 100 + "me@x.fr", "9.9.9.9@1.2.3.4",
]


def plain(text: str) -> list[tuple[str, int, int]]:
    return [(kind, *m.span()) for kind, (pattern, valid) in PATTERNS.items() for m in re.finditer(pattern, text) if valid(m[0])]


def test_matches_plain_patterns():
    random.seed(3)
    noise = ["".join(random.choices("0123456789.-+@ ()aé%", k=random.randrange(1, 60))) for _ in range(20_000)]
    noise += ["".join(random.choices("0123456789", k=16)) for _ in range(2_000)]
    for text in TEXTS + noise:
        assert [s for s in find_personal_data(text) if s[0] in PATTERNS] == plain(text), text


def test_accounts_and_logins():
    account = "GB82 WEST 1234 5698 7654 32"
    text = f"IBAN: {account}, IBAN GB83WEST12345698765432, ftp://me:secret@host.example/x http://host:80/y"
    found = [(kind, text[start:end]) for kind, start, end in find_personal_data(text) if kind in ("account", "login")]
    assert found == [("account", account), ("login", "me:secret")]


def test_column_and_mask(spark):
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*TEXTS, None])], "doc_id long, text string, kind int")
    found = rows.select("doc_id", "text", personal_data("text").alias("spans")).withColumn("masked", mask("text", "spans")).collect()
    assert len(found) == len(TEXTS) + 1
    for r in found:
        assert [tuple(s) for s in r["spans"]] == find_personal_data(r["text"] or "")
        if r["text"] is None:
            assert r["masked"] is None
        elif not r["spans"]:
            assert r["masked"] == r["text"]
        else:
            assert len(find_personal_data(r["masked"])) < len(r["spans"])
    assert found[0]["masked"] == "Write to [email], or a@[email], @x.y, a@b. and é[email]."
    assert rows.limit(0).select(personal_data("text")).count() == 0
    assert rows.filter("text = '@'").select(F.size(personal_data("text"))).first()[0] == 0
