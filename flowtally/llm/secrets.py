"""Secrets in texts: those that show by themselves, and credentials made of several parts.

A short password, a login name or a server's address says little alone, and each is common in
clean text.  Together in one place they give access, so such weak parts are reported only where
complementary ones stand close by.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.encoding import text_slices
from flowtally.session import read_table

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Each kind with its pattern, the group whose length counts, and the least length.
STRONG = {
    "assign": (re.compile("(?:password|passwd|secret|token|api_?key)" + _VALUE, re.I | re.A), 1, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}
WEAK = {
    "login": (re.compile(r"\b(?:user(?:_?name)?|login|account|client_?id|access_?key_?id)" + _VALUE, re.I | re.A), 1, 3),
    "key": (re.compile(r"\b(?:pass(?:word|wd|phrase)?|pwd|secret|token|auth|[a-z]*_?key)" + _VALUE, re.I | re.A), 1, 4),
    "endpoint": (re.compile(r"\b(?:[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+|(?:host(?:name)?|endpoint|server)" + _VALUE + ")", re.I | re.A), 0, 6),
}
KINDS = [*STRONG, *WEAK]
SECRETS, OPENINGS = ("assign", "hex", "key"), ("access", "login", "endpoint")  # one of each makes a credential
SCOPE = 200  # characters between the parts of a credential at most
# A text without any of these holds nothing to look for.
HINT = r"(?i)[:=][ ]*[\"']?[a-z0-9+/_.=-]|://"
SPANS = "array<struct<kind: string, start: int, end: int, partner: int>>"


def found_spans(text: str, patterns: dict) -> list[tuple[int, int, int]]:
    """Start, kind and end of all matches that are long enough."""
    return [(m.start(), KINDS.index(kind), m.end()) for kind, (pattern, group, least) in patterns.items()
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def partners(starts: np.ndarray, ends: np.ndarray, kinds: np.ndarray, seek: np.ndarray, among: tuple[str, ...]) -> np.ndarray:
    """For the spans ``seek``, the first span of a kind in ``among`` within their scope, or -1.

    An interval join over sorted ends: a span's scope reaches ``SCOPE`` characters to both sides.
    """
    others = np.flatnonzero(np.isin(kinds, [KINDS.index(kind) for kind in among]))
    others = others[np.argsort(ends[others], kind="stable")]
    if not len(others):
        return np.full(len(seek), -1)
    near = np.searchsorted(ends[others], starts[seek] - SCOPE)
    partner = others[np.minimum(near, len(others) - 1)]
    return np.where((near < len(others)) & (starts[partner] <= ends[seek] + SCOPE), partner, -1)


def linked_spans(text: str) -> list[tuple[str, int, int, int | None]]:
    """All strong spans of a text, and the weak ones with a complementary span in scope."""
    spans = found_spans(text, STRONG)
    taken = np.zeros(len(text) + 1, bool)
    for start, _, end in spans:
        taken[start:end] = True
    weak = []
    for start, kind, end in sorted(found_spans(text, WEAK), key=lambda s: (s[0], -s[2])):
        if not taken[start:end].any():
            taken[start:end] = True
            weak.append((start, kind, end))
    spans = sorted(spans + weak)
    if not weak:
        return [(KINDS[kind], start, end, None) for start, kind, end in spans]
    starts, kinds, ends = np.array(spans).T
    partner = np.full(len(spans), -1)
    for mine, others in ((SECRETS, OPENINGS), (OPENINGS, SECRETS)):
        seek = np.flatnonzero(np.isin(kinds, [KINDS.index(kind) for kind in mine]))
        partner[seek] = partners(starts, ends, kinds, seek, others)
    return [(KINDS[kind], start, end, spans[p][0] if p >= 0 else None) for (start, kind, end), p in zip(spans, partner.tolist())
            if p >= 0 or KINDS[kind] in STRONG]


def secret_spans(text: str = "text") -> Column:
    """The secrets of a text column, by place: ``kind``, ``start``, ``end`` and ``partner``.

    Places are in code points, ``end`` is exclusive.  ``assign``, ``access`` and ``hex`` are secrets by
    themselves and always reported.  ``login``, ``key`` (a short or differently named one) and
    ``endpoint`` are reported only if a part that completes them is at most 200 characters away;
    ``partner`` is where the first such part starts, null without one.  Weak spans never overlap
    others.  Null and empty texts have no secrets.  Texts are read whole.
    """

    @F.arrow_udf(SPANS)
    def find(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("partner", pa.int32())]))
        found = [[] for _ in range(len(column))]
        row = 0
        for _, texts in text_slices([pa.RecordBatch.from_arrays([column], names=["text"])]):
            hints = pc.or_(pc.match_substring_regex(texts, HINT), pc.match_substring_regex(texts, "AKIA[A-Z0-9]|[0-9a-f]{32}"))
            for i in np.flatnonzero(hints.to_numpy(zero_copy_only=False)).tolist():
                found[row + i] = [dict(zip(("kind", "start", "end", "partner"), span)) for span in linked_spans(texts[i].as_py())]
            row += len(texts)
        return pa.array(found, kind)

    return find(F.col(text))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "<secret>") -> DataFrame:
    """Replace every reported span of the texts by ``mask``; other columns stay as they are."""
    ends = F.transform("_spans", lambda s: s["end"])
    reach = F.transform("_spans", lambda s, i: F.coalesce(F.array_max(F.slice(ends, 1, i)), F.lit(0)))
    parts = F.transform("_spans", lambda s, i: F.when(s["start"] >= F.get(reach, i), F.concat(
        F.substring(F.col(text), F.get(reach, i) + 1, s["start"] - F.get(reach, i)), F.lit(mask))).otherwise(""))
    rest = F.substring(F.col(text), F.array_max(ends) + 1, F.length(text))
    masked = F.when(F.size("_spans") > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(F.col(text))
    return docs.withColumn("_spans", secret_spans(text)).withColumn(text, masked).select(*docs.columns)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document: how many of each strong kind, a digest of them, and all spans."""
    found = read_table(spark, sf_dir, "documents").select("doc_id", secret_spans().alias("found"))
    strong = F.filter("found", lambda s: s["kind"].isin(*STRONG))
    counts = [F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in STRONG]
    return found.select("doc_id", *counts, F.sha2(span_list(strong), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))
