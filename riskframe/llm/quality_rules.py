"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects a document when a share measured on its text is above a cutoff. Cutoffs
are chosen per stratum (the document's language) from labelled good documents: going from
loose to strict, a cutoff is accepted as long as an exact binomial test shows that the rule
rejects at most its part of the allowed rate of good documents. Testing in this fixed order
and stopping at the first failure needs no correction within a rule; the error level is
divided among rules and strata, and the allowed rate among rules. So with the stated
confidence, no stratum loses more than ``max_loss`` of its good documents to all rules
together. A stratum with too few labels to certify a cutoff is not filtered by that rule.

All measures are column expressions; only counts per stratum, rule and cutoff reach the
planning session.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\t-\r]+"
NO_SPACE = r"[^\x20\t-\r]"
SYMBOLS = "[#*$%&|<>]"
LOUD = "[!A-Z]"
CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, character, ""))


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a window of words that occurs twice or more in the array."""
    def covered(hashes: Column) -> Column:
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _once(places, lambda p: F.filter(p, lambda x, j: (x["h"] == F.get(p, j - 1)["h"]).eqNullSafe(True)
                                                 | (x["h"] == F.get(p, j + 1)["h"]).eqNullSafe(True)))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        first = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n"))
        count = F.aggregate(starts, first, lambda s, i: F.struct(
            i.alias("last"), (s["n"] + F.least(F.lit(window), i - s["last"])).alias("n")), lambda s: s["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(count)

    def windows(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - (window - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, window)]))

    return _once(words, lambda w: _once(windows(w), covered))


def measures(text: Column) -> Column:
    """A struct of counts over the whole text; a null text counts as an empty one."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NO_SPACE))
    return _once(words, lambda w: F.struct(
        F.struct(F.size(w).alias("all"), repeated_words(w).alias("repeated")).alias("words"),
        _once(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))).alias("lines"),
        F.length(F.array_join(w, "")).alias("word_chars"),
        _count(text, SYMBOLS).alias("symbols"),
        _count(text, LOUD).alias("loud"),
    ))


def _shares(m: Column) -> dict[str, Column]:
    """What each rule compares with its cutoff."""

    def share(part: Column, whole: Column) -> Column:
        return part / F.greatest(whole, F.lit(1))

    return {
        "symbols": share(m["symbols"], m["word_chars"]),
        "loud": share(m["loud"], m["word_chars"]),
        "repeated_words": share(m["words"]["repeated"], m["words"]["all"]),
        "repeated_lines": share(m["lines"]["repeated"], m["lines"]["all"]),
    }


def binomial_tail(k: int, n: int, rate: float) -> float:
    """The exact chance of at most ``k`` hits in ``n`` trials of the given rate.

    Terms are added from the likeliest one on and left out once they no longer change the
    sum, so the work grows with the square root of ``n`` at most.
    """
    if k >= n:
        return 1.0
    top = min(k, int(n * rate))
    first = math.exp(math.lgamma(n + 1) - math.lgamma(top + 1) - math.lgamma(n - top + 1) + top * math.log(rate) + (n - top) * math.log1p(-rate))
    total = term = first
    for i in range(top, 0, -1):
        term *= i * (1 - rate) / ((n - i + 1) * rate)
        total += term
        if term < total * 1e-17:
            break
    term = first
    for i in range(top, k):
        term *= (n - i) * rate / ((i + 1) * (1 - rate))
        total += term
        if term < total * 1e-17:
            break
    return min(1.0, total)


Cutoffs = dict[str, dict[str | None, float]]


def certified_cutoffs(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", stratum_col: str = "lang",
                      label_col: str = "quality", max_loss: float = 0.05, error: float = 0.05) -> Cutoffs:
    """For each rule and stratum the strictest certified cutoff; strata without one are absent.

    ``measured`` holds the ``measures`` of all documents beside their id and stratum.
    ``labels`` marks good documents with 1. Ids that are labelled twice count once, and as
    bad if any of their labels is. Without labels there are no cutoffs.
    """
    shares = _shares(F.col("measures"))
    marks = labels.groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).alias("_good")).where("_good = 1")
    held = measured.select(F.col(id_col).alias("_id"), F.col(stratum_col).alias("stratum"),
                           *[share.alias(rule) for rule, share in shares.items()]).join(marks, "_id")
    above = [F.count_if(F.col(rule) > cutoff) for rule in shares for cutoff in CUTOFFS]
    counts = held.groupBy("stratum").agg(F.count("*"), *above).collect()
    level, allowed = error / max(1, len(shares) * len(counts)), max_loss / len(shares)
    found: dict[str, dict[str | None, float]] = {rule: {} for rule in shares}
    for stratum, n, *lost in counts:
        for i, rule in enumerate(shares):
            for cutoff, k in zip(CUTOFFS, lost[i * len(CUTOFFS):]):
                if k > n * allowed or binomial_tail(k, n, allowed) > level:
                    break
                found[rule][stratum] = cutoff
    return found


def verdict(m: Column, stratum: Column, cutoffs: Cutoffs, min_words: int = 50, max_repeated: float = 0.5) -> Column:
    """From a text's measures a struct of ``base_failed`` (too few words, or too many of them
    repeated) and ``kept``."""
    words = m["words"]
    base = (words["all"] < min_words) | (words["repeated"] > max_repeated * words["all"])
    rejected = F.lit(False)
    for rule, share in _shares(m).items():
        for name, cutoff in cutoffs[rule].items():
            rejected |= stratum.eqNullSafe(F.lit(name)) & (share > cutoff)
    return F.struct(base.alias("base_failed"), (~base & ~rejected).alias("kept"))


def accepted(text: Column, stratum: Column, cutoffs: Cutoffs) -> Column:
    """Whether a text is kept, measured once; for filtering documents where they lie."""
    return _once(measures(text), lambda m: verdict(m, stratum, cutoffs)["kept"])
