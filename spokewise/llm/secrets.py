"""Secret scans: a trigram inverted index finds the texts worth matching a rule against.

Each rule's regular expression implies which three-byte strings every match must hold. These
make a Boolean query, which is answered from postings kept for each batch of texts; only
texts that satisfy it are matched. A rule whose pattern implies no trigram, such as a run of
hexadecimal digits, is matched against every text. The index only ever adds candidates, so the
spans equal those of matching every rule against every text.

Null texts count as empty and hold no secret. Repeated rows are scanned each on its own.
"""

from __future__ import annotations

import importlib
import re
import sys
from collections.abc import Callable
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.rows import annotate
from spokewise.llm.words import text_bytes

_parser = importlib.import_module("re._parser" if sys.version_info >= (3, 11) else "sre_parse")


class Rule(NamedTuple):
    """A kind of secret: matches whose `group` is shorter than `least` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    flags: int = re.ASCII


#: The kinds that every scan reports; runs of hexadecimal digits are taken whole.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
        flags=re.ASCII | re.IGNORECASE,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Well-known credential formats with prefixes of their own.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + FORMAT_RULES

#: More alternative strings than this and the query is cut there, which only weakens it.
MAX_STRINGS = 64

#: All clauses must hold; a clause holds if all trigrams of one of its alternatives occur.
Query = list[set[frozenset[str]]]


def _clause(strings: set[str]) -> Query:
    options = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    if frozenset() in options:
        return []
    return [{o for o in options if not any(other < o for other in options)}]


def _strings(kind: str, value: object) -> set[str] | None:
    """All strings, in lower case, that one node of a parsed pattern matches, if they are few."""
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN":
        found: set[str] = set()
        for name, part in value:
            if str(name) == "LITERAL":
                found.add(chr(part).lower())
            elif str(name) == "RANGE" and part[1] - part[0] < MAX_STRINGS:
                found |= {chr(c).lower() for c in range(part[0], part[1] + 1)}
            else:
                return None
        return found if len(found) <= 8 else None
    if kind == "SUBPATTERN":
        return _sequence(value[-1])
    if kind == "BRANCH":
        parts = [_sequence(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind == "MAX_REPEAT" and value[:2] == (0, 1):
        inner = _sequence(value[2])
        return None if inner is None else inner | {""}
    return None


def _sequence(nodes: object) -> set[str] | None:
    strings = {""}
    for kind, value in nodes:
        more = _strings(str(kind), value)
        if more is None or len(more) * len(strings) > MAX_STRINGS:
            return None
        strings = {a + b for a, b in product(strings, more)}
    return strings


def trigram_query(pattern: str) -> Query:
    """What trigrams, in lower case, a text must hold for the pattern to match; [] if none."""
    query: Query = []
    strings = {""}
    for kind, value in _parser.parse(pattern):
        more = _strings(str(kind), value)
        if more is not None and len(more) * len(strings) <= MAX_STRINGS:
            strings = {a + b for a, b in product(strings, more)}
        else:
            query += _clause(strings)
            strings = more if more is not None else {""}
    return query + _clause(strings)


class TrigramIndex:
    """Postings of the trigrams that a set of rules asks for, over one batch of texts."""

    BLOCK = 1 << 20

    def __init__(self, queries: list[Query]) -> None:
        wanted = {gram for query in queries for clause in query for option in clause for gram in option}
        self.codes = {gram: int.from_bytes(gram.encode("latin-1"), "big") for gram in wanted}
        self.asked = np.zeros(1 << 24, dtype=bool)
        self.asked[list(self.codes.values())] = True
        self.lower = np.arange(256, dtype=np.uint32)
        self.lower[ord("A") : ord("Z") + 1] += 32
        self.postings: dict[int, np.ndarray] = {}
        self.size = 0

    def fill(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """Indexes the texts data[offsets[i]:offsets[i + 1]], in place of any earlier ones."""
        self.size = len(offsets) - 1
        codes, places = [], []
        for begin in range(0, max(0, len(data) - 2), self.BLOCK):
            block = self.lower[data[begin : begin + self.BLOCK + 2]]
            grams = block[:-2] << 16 | block[1:-1] << 8 | block[2:]
            hits = np.flatnonzero(self.asked[grams])
            codes.append(grams[hits])
            places.append(hits + begin)
        found = np.concatenate(codes) if codes else np.zeros(0, dtype=np.uint32)
        place = np.concatenate(places) if places else np.zeros(0, dtype=np.int64)
        owners = np.searchsorted(offsets, place, side="right") - 1
        self.postings = {code: np.unique(owners[found == code]) for code in self.codes.values()}

    def candidates(self, query: Query) -> np.ndarray:
        """Texts that satisfy the query: all of them if it asks for nothing."""
        left = np.arange(self.size)
        for clause in query:
            either = np.zeros(0, dtype=np.int64)
            for option in clause:
                both = left
                for gram in option:
                    both = np.intersect1d(both, self.postings[self.codes[gram]], assume_unique=True)
                either = np.union1d(either, both)
            left = either
        return left


def match_rule(rule: Rule, compiled: re.Pattern, text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping matches of a rule, without those whose secret is too short."""
    return [
        m.span()
        for m in compiled.finditer(text)
        if m.end(rule.group) - m.start(rule.group) >= rule.least
    ]


SPAN_SCHEMA = "array<struct<kind:string,begin:long,finish:long>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int64()), ("finish", pa.int64())]))


class Scanner:
    """Finds the matches of a set of rules in batches of texts."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        self.compiled = [re.compile(rule.pattern, rule.flags) for rule in rules]
        self.queries = [trigram_query(rule.pattern) for rule in rules]
        self.index = TrigramIndex(self.queries)

    def scan(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """Per text its matches as (begin, place of the rule, end), in order."""
        self.index.fill(*text_bytes(texts))
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for place, rule in enumerate(self.rules):
            for i in self.index.candidates(self.queries[place]).tolist():
                spans = match_rule(rule, self.compiled[place], texts[i].as_py() or "")
                found[i] += [(begin, place, end) for begin, end in spans]
        return [sorted(spans) for spans in found]


def find_secrets(
    docs: DataFrame, text: str = "text", keep: str = "*", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Rows as the struct `row`, with the `spans` of their secrets by begin, then kind."""

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        scanner = Scanner(rules)

        def measure(texts: pa.Array) -> list[pa.Array]:
            spans = [
                [{"kind": rules[k].kind, "begin": a, "finish": b} for a, k, b in found]
                for found in scanner.scan(texts)
            ]
            return [pa.array(spans, type=_SPANS)]

        return measure

    return annotate(docs, make, f"spans {SPAN_SCHEMA}", text, keep)


def mask_secrets(docs: DataFrame, mask: str = "[secret]", text: str = "text") -> DataFrame:
    """The rows with each secret in their texts, and whatever overlaps it, replaced by `mask`."""

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        scanner = Scanner(RULES)

        def cover(value: str | None, spans: list[tuple[int, int, int]]) -> str | None:
            parts, place = [], 0
            for begin, _, end in spans:
                if begin >= place:
                    parts += [value[place:begin], mask]
                place = max(place, end)
            return "".join([*parts, value[place:]]) if spans else value

        def measure(texts: pa.Array) -> list[pa.Array]:
            masked = [cover(t.as_py(), s) for t, s in zip(texts, scanner.scan(texts), strict=True)]
            return [pa.array(masked, pa.string())]

        return measure

    masked = annotate(docs, make, "masked string", text)
    return masked.select(F.col("row").withField(text, F.col("masked")).alias("row")).select("row.*")


def _joined(spans: str) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.begin, s.finish)), ","
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by kind, a digest of the base kinds, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_secrets(docs, keep="doc_id").select("row.doc_id", "spans")
    kinds = [rule.kind for rule in BASE_RULES]
    base = found.withColumn("base", F.filter("spans", lambda s: s.kind.isin(*kinds)))
    counts = [_count(kind).alias(f"n_{kind}") for kind in kinds]
    digest = F.sha2(_joined("base"), 256).alias("base_sha256")
    return base.select("doc_id", *counts, digest, _joined("spans").alias("spans"))
