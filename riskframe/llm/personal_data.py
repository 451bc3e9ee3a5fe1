"""Personal data in texts, and the terms that would give it away after it is masked.

E-mail and IP addresses, card and phone numbers are found by their form. Masking them is not
enough where a term keeps company with one of them: whoever knows that a nickname or a
street always stands beside a certain number can still tell the number. How much a term
reveals is estimated from the whole corpus. An identifier's information is the negative
logarithm of its share of all documents; a term reveals the part by which knowing the term
raises the identifier's chance. Terms that reveal more than a threshold are generalised to
their class in every document that holds the identifier, and removed above a second one.

Identifiers and the terms around them are a small table; only documents that hold an
identifier are read again.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.sources.workspace import shared_root

#: Kinds in the order in which spans with one start are listed; the first four are identifiers.
KINDS = ("email", "ip", "card", "phone", "general", "removed")
IDENTIFIERS = KINDS[:4]
_GENERAL, _REMOVED = 4, 5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OTHER = re.compile(r"[^0-9]+")
_WORD = re.compile(r"\w{3,}")
#: Fields stand in the order in which spans are sorted.
_SPANS = "array<struct<start:int,kind:int,end:int>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each domain back over the name before it, so that long runs without ``@`` cost nothing."""
    last = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            last = found.end()
            yield start, last


def identifiers(text: str) -> list[Span]:
    """Start, kind and end (exclusive) of every identifier, in code points, in text order."""
    spans = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found[0].split(".")):
            spans.append((found.start(), 1, found.end()))
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for found in pattern.finditer(text):
            if found.end() - found.start() >= least:
                digits = _OTHER.sub("", found[0])
                if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                    spans.append((found.start(), kind, found.end()))
    return sorted(spans)


def _company(text: str, spans: list[Span], reach: int) -> list[tuple[str, list[str]]]:
    """Each identifier in a plain spelling, with the distinct terms among ``reach`` words on either side."""
    if not spans:
        return []
    words = [word for word in _WORD.finditer(text) if not _within(word.start(), word.end(), spans)]
    starts = [word.start() for word in words]
    near: dict[str, set[str]] = {}
    for start, kind, end in spans:
        value = text[start:end]
        name = f"{KINDS[kind]} {value.lower() if kind < 2 else _OTHER.sub('', value)}"
        at, after = bisect_left(starts, start), bisect_left(starts, end)
        near.setdefault(name, set()).update(word[0].lower() for word in words[max(0, at - reach):at] + words[after:after + reach])
    return [(name, sorted(terms)) for name, terms in near.items()]


def _within(start: int, end: int, spans: list[Span]) -> bool:
    """Whether a piece of text overlaps one of the sorted spans. Few spans overlap each other, and only briefly."""
    at = bisect_right(spans, (end,))
    return any(span[2] > start for span in spans[max(0, at - 4):at])


def _scanned(docs: DataFrame, reach: int) -> DataFrame:
    """``id``, ``spans`` and ``near`` (identifiers and the terms around them); ``text`` only of rows with identifiers."""
    near_type = pa.list_(pa.struct([("identifier", pa.string()), ("terms", pa.list_(pa.string()))]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            spans = [identifiers(text) for text in texts]
            near = [[{"identifier": name, "terms": terms} for name, terms in _company(text, found, reach)] for text, found in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([[dict(zip(("start", "kind", "end"), span)) for span in found] for found in spans], _SPAN_TYPE),
                pa.array(near, near_type), pa.array([text if found else None for text, found in zip(texts, spans)], pa.string())],
                ["id", "spans", "near", "text"])

    kinds = f"id {docs.schema['id'].dataType.simpleString()}, spans {_SPANS}, near array<struct<identifier:string,terms:array<string>>>, text string"
    return docs.mapInArrow(scan, kinds)


def _document_counts(docs: DataFrame, held_words: int = 500_000) -> DataFrame:
    """``term, documents``: in how many documents each term occurs, counted up in the tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flushed() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])
            counts.clear()
            return rows

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(set(_WORD.findall((text or "").lower())))
                if len(counts) > held_words:
                    yield flushed()
        yield flushed()

    return docs.select("text").mapInArrow(count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("documents"))


def revealing_terms(found: DataFrame, docs: DataFrame, general: float, removed: float, support: int) -> DataFrame:
    """``identifier, term, kind``: the terms that tell an identifier, and what to do with them.

    Only terms seen with an identifier in ``support`` different texts count, so that copies of
    one document, whose words are all rare, prove nothing.
    """
    total = found.agg(F.count("*")).scalar()
    near = found.where(F.size("near") > 0).select(F.xxhash64("text").alias("copy"), F.explode("near").alias("near")).select("copy", "near.*")
    held = near.groupBy("identifier").agg(F.count("*").alias("_held"), F.count_distinct("copy").alias("_texts")).where(F.col("_texts") >= support)
    pairs = near.select("copy", "identifier", F.explode("terms").alias("term")).groupBy("identifier", "term").agg(
        F.count("*").alias("_both"), F.count_distinct("copy").alias("_copies")).where(F.col("_copies") >= support)
    pairs = pairs.join(held, "identifier").checkpoint()
    if pairs.isEmpty():
        return pairs.select("identifier", "term", F.lit(_GENERAL).alias("kind"))
    rows = pairs.join(_document_counts(docs), "term")
    alone, given = F.log(F.col("_held") / total), F.log(F.col("_both") / F.greatest("documents", "_both"))
    reveals = 1 - F.try_divide(given, alone)
    kind = F.when(reveals >= removed, _REMOVED).when(reveals >= general, _GENERAL)
    return rows.select("identifier", "term", kind.alias("kind")).where("kind is not null")


def _term_spans(text: Column, spans: Column, terms: Column) -> Column:
    """Where the given terms stand in a text, outside of identifiers."""

    @F.arrow_udf(_SPANS)
    def places(texts: pa.Array, known: pa.Array, wanted: pa.Array) -> pa.Array:
        rows = []
        for text, found, terms in zip(texts.to_pylist(), known.to_pylist(), wanted.to_pylist()):
            kinds = {}
            for term in terms:  # the stricter kind, if several identifiers share a term
                kinds[term["term"]] = max(term["kind"], kinds.get(term["term"], 0))
            found = [(span["start"], span["kind"], span["end"]) for span in found]
            rows.append([{"start": word.start(), "end": word.end(), "kind": kinds[word[0].lower()]} for word in _WORD.finditer(text)
                         if word[0].lower() in kinds and not _within(word.start(), word.end(), found)])
        return pa.array(rows, _SPAN_TYPE)

    return places(text, spans, terms)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", general: float = 0.8, removed: float = 0.95,
                       support: int = 3, reach: int = 20) -> DataFrame:
    """``id_col`` and ``spans`` of each row: an array of ``kind, start, end`` in text order.

    Kinds are ``email``, ``ip``, ``card`` and ``phone``, and for terms that reveal one of
    these ``general`` and ``removed``. A null or empty text has no spans. Repeated rows and
    null ids are scanned each for itself; an empty table gives no rows; other columns are
    ignored.
    """
    shared_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = _scanned(docs, reach).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    revealing = revealing_terms(found, docs, general, removed, support)
    held = found.where(F.size("near") > 0)
    terms = held.select("row", F.explode("near.identifier").alias("identifier")).join(revealing, "identifier")
    terms = terms.groupBy("row").agg(F.collect_set(F.struct("term", "kind")).alias("terms"))
    more = held.select("row", "text", "spans").join(terms, "row").select("row", _term_spans(F.col("text"), F.col("spans"), F.col("terms")).alias("more"))
    spans = F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast(_SPANS))))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(spans, lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("id", "row", "spans").join(more, "row", "left").select(F.col("id").alias(id_col), named.alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with identifiers replaced by their kind, terms generalised to ``[number]``,
    ``[name]`` or ``[word]``, and others removed. Of overlapping spans the first is replaced
    and the rest of the others is cut out."""

    def label(word: str) -> str:
        return "[number]" if word.isdigit() else "[name]" if word[:1].isupper() else "[word]"

    @F.arrow_udf("string")
    def replaced(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist()):
            parts, at = [], 0
            for span in spans or []:
                start, end, kind = span["start"], span["end"], span["kind"]
                if start >= at:
                    parts += [text[at:start], "" if kind == "removed" else label(text[start:end]) if kind == "general" else f"[{kind}]"]
                at = max(at, end)
            out.append(None if text is None else "".join(parts) + text[at:])
        return pa.array(out, pa.string())

    return replaced(text.cast("string"), spans)
