"""Secrets in whole texts, and the weak parts of credentials that belong together.

Three kinds of secret stand for themselves: an assigned value, an access key id
and a long hexadecimal run. A bare 40-character key or a service address says
little alone. Such parts are linked to an access key id by an interval join
within their scope, and reported only where the parts complement each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.session import Staged

ASSIGNED = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGNED_LEAST = 12
# Runs of fewer characters fail as a whole, so the least length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# Weak parts: a key of exactly 40 characters with both cases and a digit, also right after "="; an address with a host.
KEY = r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[A-Za-z0-9._~/-]*)?"

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "endpoint")
#: Characters between the beginnings of parts that may belong to one credential.
SCOPE = 400

#: Numbers that are added up apart when many of them are, and characters of a text that are cut off together.
GROUP, BLOCK = 64, 4096

SPAN = "struct<start:bigint,kind:int,end:bigint>"


def _with_value(value: Column, use) -> Column:
    """``use`` applied to a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _before(numbers: Column, merge) -> Column:
    """For each number of an array, those before it merged (added, say, or the greatest of them); 0 for the first.

    An array that grows by one number at a time is copied at each step. So only
    the results of whole groups grow this way; within its group, each number
    goes through the few before it again.
    """
    zero = F.lit(0).cast("bigint")

    def of(values: Column) -> Column:
        numbers_of_groups = F.sequence(F.lit(0), F.floor(F.size(values) / GROUP).cast("int"))
        groups = F.transform(numbers_of_groups, lambda g: F.aggregate(F.slice(values, g * GROUP + 1, GROUP), zero, merge))
        grown = F.aggregate(groups, F.array(zero), lambda done, x: F.concat(done, F.array(merge(F.element_at(done, -1), x))))

        def each(done: Column) -> Column:
            return F.transform(
                values, lambda x, i: F.aggregate(F.slice(values, i - i % GROUP + 1, i % GROUP), F.get(done, F.floor(i / GROUP).cast("int")), merge)
            )

        return _with_value(grown, each)

    return _with_value(numbers, of)


def _spans(text: Column, pattern: str, kind: str, least: int = 1, group: int = 0) -> Column:
    """All matches from left to right as ``SPAN`` structs; those with a shorter ``group`` are dropped."""
    regex = F.lit(pattern)
    own = F.transform(F.regexp_extract_all(text, regex, F.lit(0)), lambda m: F.length(m).cast("bigint"))
    kept = F.transform(F.regexp_extract_all(text, regex, F.lit(group)), F.length)
    between = F.transform(F.split(text, pattern, -1), lambda t: F.length(t).cast("bigint"))
    lengths = F.zip_with(between, own, lambda b, m: b + F.coalesce(m, F.lit(0)))  # up to the end of each match

    def found(ends_before: Column) -> Column:
        starts = F.zip_with(ends_before, between, lambda e, b: e + b)
        matches = F.arrays_zip(starts.alias("start"), own.alias("own"), kept.alias("kept"))
        matches = F.filter(matches, lambda m: m["kept"] >= least)
        return F.transform(
            matches, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("kind"), (m["start"] + m["own"]).alias("end"))
        )

    return F.when(text.rlike(pattern), _with_value(_before(lengths, lambda a, x: a + x), found)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _described(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined, by start and then in the order of ``KINDS``."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start, s.end)), ","
    )


def _linked(found: DataFrame) -> DataFrame:
    """Weak parts whose scope also has the parts that complete them, one row each."""
    parts = found.where(F.size("weak") > 0).select("doc_id", "text_hash", F.explode(F.array_distinct(F.concat("base", "weak"))).alias("part"))
    parts = parts.select("doc_id", "text_hash", "part", F.floor(F.col("part.start") / SCOPE).alias("cell")).distinct()

    def near(some: DataFrame, others: DataFrame) -> DataFrame:
        """The rows of ``some`` that begin within ``SCOPE`` characters of one of ``others``."""
        others = others.select(
            F.col("doc_id").alias("id"),
            F.col("text_hash").alias("hash"),
            F.col("part.start").alias("at"),
            F.explode(F.array(*[F.col("cell") + d for d in (-1, 0, 1)])).alias("near"),
        )
        same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")) & (F.col("cell") == F.col("near"))
        return some.join(others, same & (F.abs(F.col("part.start") - F.col("at")) <= SCOPE), "left_semi")

    def of(kind: str) -> DataFrame:
        return parts.where(F.col("part.kind") == KINDS.index(kind))

    keys = near(of("key"), of("access"))
    secrets = keys.unionByName(of("assign"))
    return keys.unionByName(near(near(of("endpoint"), of("access")), secrets))


def _base(text: Column) -> Column:
    """The spans of the kinds that stand for themselves."""
    spans = (_spans(text, ASSIGNED, "assign", ASSIGNED_LEAST, 2), _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    return F.concat(*spans)


def _may_link(text: Column) -> Column:
    """Whether a text has an access key id, without which no weak part counts, and a weak part."""
    return text.rlike(ACCESS) & (text.rlike(KEY) | text.rlike(ENDPOINT))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every text.

    Returns a row per document: ``doc_id``, ``text_hash``, ``base`` (the spans
    of the three kinds that stand for themselves) and ``spans`` (those and the
    linked weak parts). A span has ``start``, ``kind`` (an index into
    ``KINDS``) and ``end``, exclusive, in characters; spans may overlap.

    A 40-character key counts near an access key id, and an address near both
    an id and a secret. Null and empty texts have no spans. Repeated rows, and
    rows without an id, are all returned. Other columns are not read, so their
    names cannot clash.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    weak = F.when(
        _may_link(F.col("text")), F.concat(_spans(F.col("text"), KEY, "key"), _spans(F.col("text"), ENDPOINT, "endpoint"))
    ).otherwise(F.array().cast(f"array<{SPAN}>"))
    found = Staged(docs.sparkSession, rows.select("doc_id", "text_hash", _base(F.col("text")).alias("base"), weak.alias("weak")), "secrets").df
    more = _linked(found).groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.collect_set("part").alias("more"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    spans = F.concat("base", F.coalesce("more", F.array().cast(f"array<{SPAN}>")))
    return found.join(more, same, "left").select("doc_id", "text_hash", "base", spans.alias("spans"))


def span_report(found: DataFrame) -> DataFrame:
    """Counts and descriptions of the spans that :func:`find_secrets` returns, a row per document."""
    kinds = F.transform("base", lambda s: s.kind)
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(BASE_KINDS)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_described(F.col("base")), 256).alias("base_sha256"), _described(F.col("spans")).alias("spans")
    )


def _between(blocks: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` of a text given as blocks of ``BLOCK`` characters."""
    first, last = (F.floor(x / BLOCK).cast("int") for x in (start, end))
    head = F.substring(F.get(blocks, first), (start % BLOCK + 1).cast("int"), F.least(end - start, F.lit(BLOCK)).cast("int"))
    tail = F.coalesce(F.substring(F.get(blocks, last), F.lit(1), (end % BLOCK).cast("int")), F.lit(""))
    longer = F.concat(head, F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""), tail)
    return F.coalesce(F.when(first == last, head).otherwise(longer), F.lit(""))


def redacted(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with ``mark`` in place of each span, or of several that overlap."""

    def joined(spans: Column, blocks: Column) -> Column:
        covered = _before(F.transform(spans, lambda s: s["end"]), lambda a, x: F.greatest(a, x))
        apart = F.zip_with(spans, covered, lambda s, c: F.struct(c.alias("after"), s["start"].alias("start")))
        end = F.struct(F.array_max(F.transform(spans, lambda s: s["end"])).alias("after"), F.length(text).cast("bigint").alias("start"))
        apart = F.concat(F.filter(apart, lambda x: x["start"] >= x["after"]), F.array(end))
        return F.array_join(F.transform(apart, lambda x: _between(blocks, x["after"], x["start"])), mark)

    # A place far inside a long text is found by counting characters from its beginning, so the text is cut only once.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _with_value(F.array_sort(spans), lambda s: _with_value(blocks, lambda b: joined(s, b)))).otherwise(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with every span that :func:`find_secrets` finds in ``text`` redacted; ``n_chars`` follows.

    Most texts have no parts to link, and are redacted where they are read;
    only the others are joined with their linked spans.
    """
    may_link = F.coalesce(_may_link(docs["text"]), F.lit(False))

    def redact(rows: DataFrame, spans: Column) -> DataFrame:
        some = F.size(spans) > 0
        text = F.when(some, redacted(docs["text"], spans)).otherwise(docs["text"])
        new = {"text": text.alias("text")}
        if "n_chars" in docs.columns:
            new["n_chars"] = F.when(some, F.length(text).cast("long")).otherwise(docs["n_chars"]).alias("n_chars")
        return rows.select(*[new.get(c, docs[c]) for c in docs.columns])

    linked = docs.where(may_link)
    found = find_secrets(linked).groupBy("doc_id", "text_hash").agg(F.first("spans").alias("found_spans"))
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "found_spans")
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"])
    return redact(docs.where(~may_link), _base(docs["text"])).union(redact(linked.join(found, same), found["found_spans"]))
