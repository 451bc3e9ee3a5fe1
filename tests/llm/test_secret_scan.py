"""Strong findings against a plain scan, and weak ones only beside their complement.

All credentials here are made up for the tests.
"""

import re

from riskframe.llm import secret_scan

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def plain_spans(text):
    text = text or ""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def scan(df):
    return [(row.doc_id, [tuple(s) for s in row.spans]) for row in secret_scan.find_secrets(df).collect()]


def test_weak_spans_need_a_complement_nearby(spark):
    opaque, place = "Ab3dE5fG7hI9kL1mN3pQ5", "https://db.example.com"
    texts = [opaque, place, f"{opaque} {place}", f"{opaque} {'x ' * 400} {place}", f"user: maria {place}",
             f"user: maria token={'z' * 9}", "\n".join(f"user: u{i:03} {opaque}" for i in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = dict(scan(docs))
    assert [found[i] for i in (0, 1, 3, 4)] == [[], [], [], []]
    assert found[2] == [("opaque", 0, 21), ("endpoint", 22, 44)]
    assert [kind for kind, _, _ in found[5]] == ["account", "assign"]
    assert len(found[6]) == 600
