"""The best documents per item, against a plain ranking of all documents."""

import math
import random
import re
from collections import Counter

import pytest

from riskframe.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    counts = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, all_terms = sum(size > 0 for size in sizes), sum(sizes)
    held = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in set(items):
        scores = []
        for (doc_id, c), size in zip(counts, sizes):
            score = 0
            for term in words(text):
                if tf := c[term]:
                    m = 100 - 75 + 75 * size * n_docs // all_terms
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda row: (row[0], row[1], row[2] or 0))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_postings", [50, 1 << 21])
def test_no_document_is_lost_to_the_bounds(spark, block_postings):
    """Many lengths and frequencies, with ties, over several strata, blocks and tasks."""
    rng = random.Random(3)
    common = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(common, [1 / (j + 1) for j in range(60)], k=rng.choice([1, 2, 5, 20, 80])))) for i in range(400)]
    docs += [(1000 + i, text) for i, text in docs[:100]]
    items = [(i, " ".join(rng.choices(common, k=rng.randint(1, 12)))) for i in range(25)]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
                                 spark.createDataFrame(items, "item_id bigint, text string"), block_postings=block_postings)
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, items, 10)
