"""Find secrets in text, and link the parts of credentials that are spread over a passage."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import table

#: Parts of one credential lie at most this many code points apart.
SCOPE_CHARS = 200

#: Spans reported wherever they occur: kind, pattern, group measured, its least length. The
#: strings before a pattern are such that a text it can match holds one of them in lower case.
BASE = [
    ("assign", ("passw", "secret", "token", "api"),
     re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", ("",), re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
#: Weak candidates, reported only with their complements: names of an account, random-looking
#: strings, and places to log in to.
WEAK = [
    ("account", ("user", "login", "client", "access"),
     re.compile(r"""(?:user(?:name)?|login|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.-]{3,}""", re.I | re.A)),
    ("random", ("",), re.compile(r"[A-Za-z0-9+/_-]{20,}")),
    ("endpoint", ("://",), re.compile(r"\b[a-z][a-z0-9+]{1,15}://[A-Za-z0-9@:._/-]+", re.A)),
    ("endpoint", ("",), re.compile(r"\.(?<=[0-9]\.)[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![0-9])")),
]
KINDS = ["assign", "access", "hex", "account", "random", "endpoint"]
#: What part of a credential each kind is.
ROLES = {"assign": "secret", "hex": "secret", "random": "secret", "access": "identifier", "account": "identifier", "endpoint": "endpoint"}

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def base_spans(text: str, lower: str) -> list[Span]:
    """Base spans in order of start, then kind; overlaps between kinds stay. ``lower``: ``text.lower()``."""
    return sorted((m.start(), KINDS.index(kind), m.end()) for kind, hints, pattern, group, least in BASE if any(h in lower for h in hints)
                  for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least)


def weak_spans(text: str, lower: str) -> Iterator[Span]:
    for kind, hints, pattern in WEAK:
        if any(h in lower for h in hints):
            for m in pattern.finditer(text):
                start = m.start()
                if kind == "random" and not (re.search("[0-9]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[a-z]", m[0])):
                    continue
                if text[start] == ".":  # an address is found by its dots: add the number before them
                    start -= len(re.search("[0-9]{1,3}$", text[max(0, start - 3):start])[0])
                yield start, KINDS.index(kind), m.end()


def linked_spans(text: str, lower: str, base: list[Span], scope: int = SCOPE_CHARS) -> list[Span]:
    """Weak candidates with complementary parts in scope, in order of start, then kind.

    An interval join by role over the sorted starts: a candidate is reported if a base span of
    another role begins in its scope, or parts of both other roles do. What overlaps a base
    span adds nothing.
    """
    weak = []
    for start, kind, end in weak_spans(text, lower):
        at = bisect_left(base, (end,))
        if all(stop <= start for _, _, stop in base[max(0, at - len(BASE)):at]):
            weak.append((start, kind, end))
    if not weak:
        return []
    strong: dict[str, list[int]] = {r: [] for r in ROLES.values()}
    every: dict[str, list[int]] = {r: [] for r in ROLES.values()}
    for start, i, _ in sorted(base + weak):
        every[ROLES[KINDS[i]]].append(start)
        if i < len(BASE):
            strong[ROLES[KINDS[i]]].append(start)

    def near(starts: list[int], span: Span) -> bool:
        at = bisect_left(starts, span[0] - scope)
        return at < len(starts) and starts[at] <= span[2] + scope

    found = []
    for span in sorted(weak):
        others = set(every) - {ROLES[KINDS[span[1]]]}
        if any(near(strong[r], span) for r in others) or all(near(every[r], span) for r in others):
            found.append(span)
    return found


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[i]}:{start}:{end}" for start, i, end in spans)


def scan(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """(``doc_id``, ``base``, ``spans``) for each row of ``docs`` (``doc_id``, ``text``).

    Both are lists of kind:start:end joined by commas, in code points with an exclusive end, by start
    and then kind; ``spans`` has the linked candidates too. Null and empty texts have none.
    One pass over the text without a shuffle, as the parts of a credential share a document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, spans = [], []
            for text in batch.column(1).to_pylist():
                text = text or ""
                lower = text.lower()
                found = base_spans(text, lower)
                base.append(as_text(found))
                spans.append(as_text(sorted(found + linked_spans(text, lower, found, scope))))
            yield pa.record_batch([batch.column(0), pa.array(base, pa.string()), pa.array(spans, pa.string())],
                                  names=["doc_id", "base", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, base string, spans string")


def documents_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locate leaked credentials in every document, so they can be masked before training."""
    count = lambda kind: F.regexp_count("base", F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}")
    return scan(table(spark, tables_dir, "documents")).select(
        "doc_id", *[count(kind) for kind, *_ in BASE], F.sha2("base", 256).alias("base_sha256"), "spans")
