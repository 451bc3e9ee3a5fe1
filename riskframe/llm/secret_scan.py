"""Credentials in texts, with weak findings confirmed by the parts that belong to them.

Three kinds are findings by themselves: an assigned password or token (``assign``), an
access key id (``access``) and a long hexadecimal key (``hex``). Others are weak: an opaque
string of mixed characters, an account name and an endpoint address occur in many harmless
texts. A weak finding is reported only if a complementary part lies close by in the same
document: a secret needs an identifier or an endpoint, and those need a secret.

Texts are scanned once. The found parts, a small table, are linked by an interval join on
the document and on stretches of its text, so no document is compared as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.sources.workspace import shared_root

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
_ACCOUNT = r"""(?i)\b(?:user(?:_?name|_?id)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
_ENDPOINT = r"""(?i)\b(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+"""

#: Kinds in the order in which spans with one start are listed; the first three stand alone.
KINDS = ("assign", "access", "hex", "opaque", "account", "endpoint")
STRONG = KINDS[:3]
_SECRETS, _PLACES = ("assign", "hex", "opaque"), ("access", "account", "endpoint")
_SPANS = "array<struct<start:int,end:int,kind:int>>"


def _always(match: Column) -> Column:
    return F.lit(True)


def _patterns() -> list[tuple[str, Callable[[Column], Column]]]:
    """For each kind its pattern and a test that a match must pass."""
    return [
        (_ASSIGN, lambda match: F.length(F.regexp_extract(match, _ASSIGN, 2)) >= 8),
        (r"AKIA[A-Z0-9]{12,}", _always),
        (r"(?<![0-9a-f])[0-9a-f]{32,}+", _always),
        (_OPAQUE, lambda match: match.rlike("[0-9]") & match.rlike("[a-z]") & match.rlike("[A-Z]")),
        (_ACCOUNT, _always),
        (_ENDPOINT, _always),
    ]


def pattern_spans(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column]) -> Column:
    """Start and end (exclusive), in code points, of a pattern's matches that pass ``keep``.

    The text between matches and the matches themselves add up to each match's place.
    """
    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["between"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind")))
        found = F.when(part["match"].isNotNull() & keep(part["match"]), F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    def located(matches: Column) -> Column:
        parts = F.arrays_zip(F.split(text, pattern, -1).alias("between"), matches.alias("match"))
        parts = parts.cast("array<struct<between:string,match:string>>")
        nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
        found = F.aggregate(parts, nothing, place, lambda state: state["spans"])
        return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(_SPANS))

    # A list of one, so that the matches are looked for once.
    return F.transform(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), located)[0]


def _complete(parts: DataFrame, reach: int) -> DataFrame:
    """Weak parts that have a complementary part within ``reach`` code points, by document row."""
    stretch = 4 * reach

    def stretches(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(F.greatest(start, F.lit(0)) / stretch), F.floor(end / stretch)))

    def among(kind: str, names: tuple[str, ...]) -> Column:
        return F.col(kind).isin([KINDS.index(name) for name in names])

    spans = parts.select("row", F.explode("spans").alias("s")).select("row", "s.*")
    weak = spans.where(F.col("kind") >= len(STRONG)).withColumn("stretch", stretches(F.col("start") - reach, F.col("end") + reach))
    other = spans.toDF("row", "from", "to", "other").withColumn("stretch", stretches(F.col("from"), F.col("to")))
    near = (F.col("from") <= F.col("end") + reach) & (F.col("start") <= F.col("to") + reach)
    fits = (among("kind", _SECRETS) & among("other", _PLACES)) | (among("kind", _PLACES) & among("other", _SECRETS))
    other = other.withColumnsRenamed({"row": "other_row", "stretch": "other_stretch"})
    same = (F.col("row") == F.col("other_row")) & (F.col("stretch") == F.col("other_stretch"))
    linked = weak.join(other, same & near & fits, "left_semi")
    return linked.groupBy("row").agg(F.collect_set(F.struct("start", "end", "kind")).alias("weak"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 300) -> DataFrame:
    """``id_col`` and ``spans`` of each row: an array of ``kind, start, end`` in text order.

    A null or empty text has no spans. Repeated rows and null ids are scanned each for
    itself; an empty table gives no rows; other columns are ignored. Weak spans that overlap
    a finding of the strong kinds are left out.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = [pattern_spans(text, pattern, kind, keep) for kind, (pattern, keep) in enumerate(_patterns())]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.select("id", F.array_sort(F.concat(*found)).alias("spans"))
    strong = F.filter("spans", lambda s: s["kind"] < len(STRONG))
    apart = F.filter("spans", lambda s: (s["kind"] < len(STRONG)) | ~F.exists(
        "strong", lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))
    parts = rows.withColumn("strong", strong).withColumn("spans", apart)
    parts = parts.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    with_weak = parts.where(F.exists("spans", lambda s: s["kind"] >= len(STRONG)))
    spans = F.array_sort(F.concat("strong", F.coalesce("weak", F.array().cast(_SPANS))))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(spans, lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return parts.join(_complete(with_weak, reach), "row", "left").select(F.col("id").alias(id_col), named.alias("spans"))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mask``."""
    def cover(state: Column, span: Column) -> Column:
        between = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mask))
        return F.struct(F.when(span["start"] >= state["at"], between).otherwise(state["out"]).alias("out"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(spans, begin, cover, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
