"""Identifiers against plain patterns, and terms that reveal them. All persons, addresses and
numbers are made up for these tests."""

import random
import re

from pyspark.sql import functions as F

from riskframe.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes_luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def plain_spans(text):
    found = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            good = {"email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((match.start(), number, match.end()))
    return sorted(found)


def test_identifiers_match_plain_patterns():
    texts = [
        "write to a.b+c@mail.example.com. or x@y, @a.b@c.de @@ q@r.s_t@u.v", "東京 ü@x.yy ip 1.2.3.4.5.6.7.8 and 256.1.1.1 0001.2.3.255 1.2.3",
        "card 4111 1111 1111 1111 4111-1111-1111-1112 411111111111111 4111111111111111", "+1 (555) 010-9999 +49.30.123456 +1 ((( +12345678 +1234567890123456",
        "+12345678901@mail.example 411111111111111@x.yy 4111111111111111@x.yy 000000000000.1.2.3",  # two kinds with one start
        "7" * 5000, "a" * 5000 + "@b.c", "+1" + " " * 3000, "", None,
    ]
    rng = random.Random(8)
    for alphabet in ("ab@.-_ ", "0123.5 -", "+12() .-", "4 1-1@.a+"):
        texts += ["".join(rng.choices(alphabet, k=rng.randint(5, 120))) for _ in range(400)]
    for text in texts:
        assert personal_data.identifiers(text or "") == plain_spans(text), text


def listed(row):
    return [(span.kind, span.start, span.end) for span in row.spans]


def test_terms_that_keep_company_with_an_identifier(spark):
    """``Zorblax`` stands only beside one number, ``meadow`` mostly; ``the`` stands everywhere."""
    rng = random.Random(2)
    filler = ["the", "river", "runs", "slowly", "under", "old", "bridge", "calls"]

    def prose():
        return " ".join(rng.choices(filler, k=12))

    texts = [f"{prose()} Zorblax of meadow {i} calls +1 555 010 9999 {prose()}" for i in range(6)]
    texts += [f"{prose()} a meadow {prose()}" for _ in range(3)] + [prose() for _ in range(60)]
    # Copies of one text prove nothing about its words.
    texts += ["Quuxly writes from lone@mail.example.com"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = personal_data.find_personal_data(docs, general=0.7, removed=0.95)
    rows = {row.doc_id: listed(row) for row in found.collect()}
    for i, text in enumerate(texts[:6]):
        at, meadow = text.index("Zorblax"), text.index("meadow")
        assert rows[i] == [("removed", at, at + 7), ("general", meadow, meadow + 6), *[span for span in rows[i] if span[0] == "phone"]]
        assert len(rows[i]) == 3
    assert all(not rows[i] for i in range(6, 69)) and all([kind for kind, _, _ in rows[i]] == ["email"] for i in range(69, 74))
    clean = docs.join(found, "doc_id").select(personal_data.sanitised(F.col("text"), F.col("spans")).alias("text")).collect()
    together = "\n".join(row.text for row in clean)
    assert "Zorblax" not in together and "555" not in together and "of [word]" in together and "calls [phone]" in together
    assert "a meadow" in together
