"""Find personal data, and the terms that would still reveal it after removal.

Patterns find email and IP addresses, card and phone numbers: the protected entities.
Removing them is not enough where other words give them away, such as a name that
only ever stands beside one address. The corpus tells how strongly a term reveals an
entity: among the distinct settings of the term, a setting being the two words on either
side of it, the share that is beside the entity, and how many bits of information that is
about it. Terms beyond both thresholds count as personal data wherever they occur. Two
mentions are enough: few mentions say more about a rare term than many about a common one.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import keyfilter

KINDS = ("email", "ip", "card", "phone", "term")

# A term must stand beside the entity in this many settings, in this share of all its
# settings, and tell this many bits about it.
MIN_SETTINGS = 2
MIN_SHARE = 0.5
MIN_BITS = 6.0
# Words on each side of an entity that count as beside it.
BESIDE = 16

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: each reaches back from its @ over the whole local part."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def find_entities(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the entities by position, then kind as in ``KINDS``."""
    text = text or ""
    found = [(start, end, "email") for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((*match.span(), "card"))
    for match in _PHONE.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            found.append((*match.span(), "phone"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _settings(text: str) -> list[tuple[str, int, int, int]]:
    """``(term, start, end, setting)`` for the terms of a text."""
    found = [(m[0].lower(), *m.span()) for m in _TERM.finditer(text)]
    around = ["", "", *(word for word, _, _ in found), "", ""]
    return [(*x, _key(" ".join((*around[i : i + 2], *around[i + 3 : i + 5])))) for i, x in enumerate(found)]


def _companions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(entity, term, setting)`` keys for the terms beside each entity."""
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py()
            entities = find_entities(text)
            terms = _settings(text) if entities else []
            starts, ends = [x[1] for x in terms], [x[2] for x in terms]
            for start, end, kind in entities:
                before, after = bisect_right(ends, start), bisect_left(starts, end)
                beside = terms[max(0, before - BESIDE) : before] + terms[after : after + BESIDE]
                entity = _key(kind + ":" + text[start:end])
                rows += [(entity, _key(term), setting) for term, _, _, setting in beside]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows)], names=["entity", "term", "setting"]
            )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    Returns per row ``doc_id``, ``text_key`` (a hash of the text) and ``spans``, an array
    of ``(start, end, kind)`` in code points, end exclusive, by position. Entities come
    first in every respect: a term that overlaps one is left out. A null or empty text
    has no spans. Repeated rows each get the same result. Copies of a passage count
    once as evidence, so duplicated documents don't turn their ordinary words into terms.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    beside = (
        documents.select("text").mapInArrow(_companions, "entity long, term long, setting long").distinct().checkpoint()
    )
    # A term beside many entities reveals none of them. This drops the common words, whose
    # settings would be too many to list.
    spread = beside.groupBy("term").agg(F.count_distinct("setting").alias("spread"))
    pairs = (
        beside.groupBy("entity", "term")
        .agg(F.count("*").alias("together"))
        .where(F.col("together") >= MIN_SETTINGS)
        .join(spread, "term")
        .where(F.col("together") >= MIN_SHARE * F.col("spread"))
        .drop("spread")
        .checkpoint()
    )
    bits = spark.sparkContext.broadcast(keyfilter.build(pairs, "term"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
    hit = pa.struct([(n, pa.int64()) for n in ("start", "end", "term", "setting")])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        any_term = bits.value.any()
        known: dict[str, int | None] = {}
        for batch in batches:
            spans, hits, sizes = [], [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                entities = find_entities(text)
                spans.append([{"start": s, "end": e, "kind": k} for s, e, k in entities])
                sizes.append(len(text))
                own = []
                if any_term:
                    words = set(_TERM.findall(text))
                    if len(known) > 400_000:
                        known.clear()
                    new = [w for w in words if w not in known]
                    keys = [_key(w.lower()) for w in new]
                    may = keyfilter.may_hold(bits.value, np.array(keys, np.int64).view(np.uint64))
                    known.update((w, k if m else None) for w, k, m in zip(new, keys, may))
                    if any(known[w] is not None for w in words):
                        for _, start, end, setting in _settings(text):
                            term = known[text[start:end]]
                            if term is not None:
                                own.append({"start": start, "end": end, "term": term, "setting": setting})
                hits.append(own)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(spans, pa.list_(span)),
                    pa.array(hits, pa.list_(hit)),
                ],
                names=["doc_id", "text_key", "size", "spans", "hits"],
            )

    scanned = documents.mapInArrow(
        scan,
        "doc_id long, text_key long, size long, spans array<struct<start: long, end: long, kind: string>>, "
        "hits array<struct<start: long, end: long, term: long, setting: long>>",
    ).checkpoint()
    found = scanned.select("doc_id", "text_key", "spans", F.explode("hits").alias("hit"))
    everywhere = (
        found.select("hit.term", "hit.setting").distinct().groupBy("term").agg(F.count("*").alias("alone"))
    )
    # About as many settings as there are words, at six characters each.
    total = (scanned.agg(F.sum("size")).first()[0] or 0) / 6
    revealing = (
        pairs.join(everywhere, "term")
        .withColumn("share", F.col("together") / F.col("alone"))
        .join(pairs.groupBy("entity").agg(F.max("together").alias("known")), "entity")
        .where((F.col("share") >= MIN_SHARE) & (F.log2(F.col("share") * total / F.col("known")) >= MIN_BITS))
        .select("term")
        .distinct()
    )
    overlaps = F.exists("spans", lambda s: (s["start"] < F.col("hit.end")) & (s["end"] > F.col("hit.start")))
    terms = (
        found.where(~overlaps)
        .withColumn("term", F.col("hit.term"))
        .join(revealing, "term", "left_semi")
        .groupBy(F.col("doc_id").alias("term_id"), F.col("text_key").alias("term_key"))
        .agg(
            F.collect_set(
                F.struct(F.col("hit.start").alias("start"), F.col("hit.end").alias("end"), F.lit("term").alias("kind"))
            ).alias("terms")
        )
    )
    same = scanned["doc_id"].eqNullSafe(terms["term_id"]) & (scanned["text_key"] == terms["term_key"])
    listed = F.array(*map(F.lit, KINDS))
    by_place = F.transform(
        F.concat("spans", "terms"),
        lambda s: F.struct(s["start"], F.array_position(listed, s["kind"]), s["end"], s["kind"]),
    )
    both = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(
        F.transform(
            F.array_sort(by_place),
            lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
        )
    )
    return scanned.join(terms, same, "left").select("doc_id", "text_key", both.alias("spans"))


def replace_spans(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind; overlapping spans merge into the first."""
    pieces, at = [], 0
    for span in spans:
        if span["start"] >= at:
            pieces += [text[at : span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join([*pieces, text[at:]])


def redact(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """The documents with all personal data of ``findings`` replaced, like ``[email]``.

    All columns stay, and texts without findings stay as they are.
    """

    @F.pandas_udf("string")
    def clean(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else replace_spans(t, s) for t, s in zip(texts, spans)], dtype=object)

    known = (
        findings.where(F.size("spans") > 0)
        .select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "spans")
        .dropDuplicates(["found_id", "found_key"])
    )
    whole = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("row.text") == F.col("found_key"))
    return whole.join(known, same, "left").select(
        *(
            clean("row.text", "spans").alias(c) if c == "text" else F.col("row")[c].alias(c)
            for c in documents.columns
        )
    )
