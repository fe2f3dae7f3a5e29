"""Secrets in texts, found for all rules in one pass of a combined automaton.

Every rule names the shortest text that gives a secret away, the characters that
go on from there, and how much is needed to count.  The automaton of all rules
meets the first part wherever it ends; a small reversed automaton per rule then
finds where the match began.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.automaton import compile_all, parse, reverse
from tramline.sources.tables import read_table

WORDS = string.ascii_letters + string.digits
#: What follows the first line of a private key: all up to its last line, or without one the base64 text,
#: whose pieces are long but for the last, which then ends its line.
KEY_BODY = (r"[^-]*+(?:-(?!----(?:BEGIN|END)\x20)[^-]*+)*+-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----"
            r"|(?:\s*(?:Proc-Type|DEK-Info):[^\n]*)*"
            r"(?:(?:(?:\\[nr]|[^A-Za-z0-9+/=])*+[A-Za-z0-9+/]{20,}+=*)++"
            r"(?:(?:\\[nr]|\s)+[A-Za-z0-9+/]++=*+(?=\\[nr]|[^\S\n]*(?:\n|\Z)))?)?")


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``opening`` and then any number of characters of ``run``.

    Matches of one kind are taken from the left and do not overlap; those with
    fewer than ``least`` characters are dropped afterwards.  ``value_only`` counts
    only the characters from the last one of the opening on.  ``body`` is a regular
    expression for what follows the opening where characters alone do not tell.
    """

    kind: str
    opening: str
    run: str
    least: int
    value_only: bool = False
    ignore_case: bool = False
    body: str = ""


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=\-]""",
         WORDS + "+/_.=-", 6, value_only=True, ignore_case=True),
    Rule("access", "AKIA[A-Z0-9]", string.ascii_uppercase + string.digits, 20),
    Rule("hex", "[0-9a-f]{8}", string.digits + "abcdef", 24),
)
#: Token formats that public services document for their credentials.
MORE_RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]", WORDS, 40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9]", WORDS + "-", 20),
    Rule("jwt", "eyJ[A-Za-z0-9_\\-]+\\.eyJ[A-Za-z0-9_\\-]", WORDS + "_-.", 40),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "", 27, body=KEY_BODY),
)

Span = tuple[str, int, int]


class SecretScanner:
    """Finds (kind, start, end) of secrets, in characters, ordered by start and then as the rules are listed."""

    def __init__(self, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES):
        self.rules = rules
        openings = [parse(r.opening, r.ignore_case) for r in rules]
        combined = compile_all(openings, anywhere=True)
        self.classes = combined.classes
        #: Each row leads to the next rows themselves; its last entry holds the rules that end there.
        self.rows: list[list] = [[None] * len(row) + [found] for row, found in zip(combined.rows, combined.accepts)]
        for row, targets in zip(self.rows, combined.rows):
            row[:-1] = [self.rows[t] for t in targets]
        self.backwards = [compile_all([reverse(node)], anywhere=False) for node in openings]
        self.runs = [re.compile(f"[{re.escape(r.run)}]*" if r.run else r.body) for r in rules]

    def _start(self, rule: int, text: bytes, end: int) -> int:
        """The leftmost start of an opening that ends at ``end``."""
        automaton, state, start = self.backwards[rule], 0, end
        for i in range(end - 1, -1, -1):
            state = automaton.rows[state][automaton.classes[text[i]]]
            if automaton.accepts[state]:
                start = i
            elif automaton.rows[state] == [state] * len(automaton.rows[state]):
                break
        return start

    def scan(self, text: str | None) -> list[Span]:
        """Spans of all secrets; characters outside Latin-1 belong to none of them."""
        raw = (text or "").encode("latin-1", "replace")
        plain = raw.decode("latin-1")
        free = [0] * len(self.rules)
        found = []
        row = self.rows[0]
        for i, c in enumerate(raw.translate(self.classes)):
            row = row[c]
            if row[-1]:
                for k in row[-1]:
                    if i >= free[k]:
                        start = self._start(k, raw, i + 1)
                        if start >= free[k]:
                            rule, free[k] = self.rules[k], self.runs[k].match(plain, i + 1).end()
                            if free[k] - (i if rule.value_only else start) >= rule.least:
                                found.append((start, k, free[k]))
        return [(self.rules[k].kind, start, end) for start, k, end in sorted(found)]

    def redact(self, text: str | None, mark: str = "[SECRET]") -> str | None:
        """The text with every secret, or run of overlapping ones, replaced by ``mark``."""
        parts, at = [], 0
        for _, start, end in self.scan(text):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join(parts) + text[at:] if parts else text


def secret_spans():
    """Column function from text to its secrets as (kind, start, end), in characters; none for NULL."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = SecretScanner()
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in scanner.scan(t)] for t in batch],
                            dtype=object)

    return spans


def without_secrets():
    """Column function from text to the text with its secrets replaced; NULL stays NULL."""

    @F.pandas_udf("string")
    def redacted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = SecretScanner()
        for batch in texts:
            yield pd.Series([scanner.redact(t) for t in batch], dtype=object)

    return redacted


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every whole document: counts of the base kinds, a digest of their spans, and all spans as text."""
    documents = read_table(spark, data_dir, "documents")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("s", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    count = lambda kind: F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (documents.select("doc_id", secret_spans()("text").alias("s"))
            .select("doc_id", count("assign"), count("access"), count("hex"),
                    F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("s")).alias("spans")))
