"""Secret scans: a trigram index names the documents that each rule has to verify."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.rows import read_documents
from tripmart.llm.words import LOWER, text_slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the group that holds the secret itself."""

    kind: str
    pattern: bytes
    group: int
    least: int


# A private key from its first line to its END line.  Lines may be indented, quoted, or joined by an escaped "\n" or
# spaces.  Without an END line the key goes on as long as lines hold nothing but base64.
KEY_MARK = rb"[A-Z ]{0,20}PRIVATE KEY-----"
ENCRYPTION = rb"""(?:(?:\s|\\[nr]|["'>#*|])*+(?:Proc-Type:\x20*4,ENCRYPTED|DEK-Info:\x20*[A-Z0-9-]++(?:,[0-9A-Fa-f]++)?))*+"""
TO_END = rb"""[A-Za-z0-9+/=\s"'\\,;>#*|]*+-----END """ + KEY_MARK
LONG_RUN = rb"""(?:\s|\\[nr]|["'>#*|,;+])*+[A-Za-z0-9+/]{40,}+={0,2}"""
WHOLE_LINE = (rb"""[\x20\t]*+(?:\r?\n|(?:\\r)?\\n(?:["'][\x20\t+,]*+\r?\n)?)[\x20\t"'>#*|]*+"""
              rb"""[A-Za-z0-9+/]++={0,2}(?=[\x20\t]*+(?:[\r\n"'\\]|\Z))""")
PRIVATE_KEY = (rb"-----BEGIN " + KEY_MARK + ENCRYPTION
               + rb"(?:" + TO_END + rb"|(?:" + LONG_RUN + rb"|" + WHOLE_LINE + rb")*+)")

# The first three are always reported by kind; the others add well-known key formats.
BASE_KINDS = ("assign", "access", "hex")
RULES = (
    Rule("assign", rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", rb"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", rb"[0-9a-f]{32,}", 0, 32),
    Rule("private_key", PRIVATE_KEY, 0, 1),
    Rule("code_host", rb"gh[opsu]_[A-Za-z0-9]{36,}", 0, 40),
    Rule("chat_app", rb"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    Rule("signed_token", rb"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+", 0, 35),
)

# A trigram query in disjunctive form: any of these sets of trigrams, each of which must be present whole.
# None: the rule has no trigram that every match holds, so every document is verified.
Query = frozenset[frozenset[bytes]] | None
MOST_STRINGS = 64


def _strings(item) -> set[bytes] | None:
    """The strings that a part of a pattern can match, in lower case, or None if they are too many to list."""
    op, value = item
    if op is sre.LITERAL:
        return {bytes([value]).lower()}
    if op is sre.IN and all(o is sre.LITERAL for o, _ in value):
        return {bytes([v]).lower() for _, v in value}
    if op is sre.SUBPATTERN:
        return _sequence_strings(value[3])
    if op is sre.BRANCH:
        parts = [_sequence_strings(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[1] is not sre.MAXREPEAT and value[1] <= 2:
        once = _sequence_strings(value[2])
        if once is None:
            return None
        found, now = set(), {b""}
        for times in range(value[1] + 1):
            found |= now if times >= value[0] else set()
            now = {a + b for a in now for b in once}
        return found
    return None


def _sequence_strings(items) -> set[bytes] | None:
    found = {b""}
    for item in items:
        more = _strings(item)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: bytes) -> Query:
    """The trigrams that any match must hold, found from the stretches of the pattern with few possible strings."""
    best: Query = None
    stretch = {b""}
    for item in [*sre_parser.parse(pattern), None]:
        more = _strings(item) if item is not None else None
        if more is not None and len(stretch) * len(more) <= MOST_STRINGS:
            stretch = {a + b for a in stretch for b in more}
            continue
        if min(map(len, stretch)) >= 3:
            query = frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in stretch)
            if best is None or min(map(len, query)) > min(map(len, best)):
                best = query
        stretch = more or {b""}
    return best


class TrigramIndex:
    """Postings from the trigrams that rules ask for to the documents of one slice of texts."""

    def __init__(self, queries: list[Query]):
        self.trigrams = sorted({t for q in queries if q for terms in q for t in terms})
        self.number = np.zeros(1 << 24, np.uint8 if len(self.trigrams) < 255 else np.uint16)
        for i, t in enumerate(self.trigrams):
            self.number[int.from_bytes(t, "big")] = i + 1

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> dict[bytes, set[int]]:
        found: dict[bytes, set[int]] = {t: set() for t in self.trigrams}
        if len(data) < 3:
            return found
        low = LOWER[data].astype(np.int32)
        numbers = self.number[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]]
        places = np.flatnonzero(numbers)
        docs = np.searchsorted(offsets, places, "right") - 1
        inside = places + 3 <= offsets[docs + 1]
        pairs = np.unique(docs[inside].astype(np.int64) * 65536 + numbers[places[inside]])
        for pair in pairs.tolist():
            found[self.trigrams[pair % 65536 - 1]].add(pair // 65536)
        return found


def candidates(query: Query, postings: dict[bytes, set[int]], docs: int) -> list[int]:
    """The documents that may match: intersected postings of each alternative, united."""
    if query is None:
        return list(range(docs))
    return sorted(set().union(*(set.intersection(*(postings[t] for t in terms)) for terms in query)))


def rule_spans(rule: Rule, text: bytes) -> list[tuple[int, int]]:
    """Leftmost matches that do not overlap; those with too short a secret are dropped."""
    return [m.span() for m in re.finditer(rule.pattern, text) if len(m.group(rule.group)) >= rule.least]


def slice_spans(rules: tuple[Rule, ...], queries: list[Query], index: TrigramIndex,
                data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Per document of a slice: (start, rule number, end) in bytes, in that order."""
    postings = index.postings(data, offsets)
    found: dict[int, list[tuple[int, int, int]]] = {}
    for number, (rule, query) in enumerate(zip(rules, queries)):
        for doc in candidates(query, postings, len(offsets) - 1):
            for start, end in rule_spans(rule, data[offsets[doc]:offsets[doc + 1]].tobytes()):
                found.setdefault(doc, []).append((start, number, end))
    return {doc: sorted(spans) for doc, spans in found.items()}


def _in_characters(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The same spans counted in code points: bytes that continue a character don't count."""
    before = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [(int(before[s]), k, int(before[e])) for s, k, e in spans]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every document, as ``doc_id`` and ``spans``, an array of (kind, start, end) in code points.

    A NULL or empty text has no spans.  Spans are ordered by start, then by the
    order of the rules.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(queries)
        for batch in batches:
            spans = []
            for data, offsets in text_slices(batch.column(1)):
                found = slice_spans(rules, queries, index, data, offsets)
                for doc in range(len(offsets) - 1):
                    own = found.get(doc)
                    spans.append([] if own is None else [
                        {"kind": rules[k].kind, "start": s, "end": e}
                        for s, k, e in _in_characters(data[offsets[doc]:offsets[doc + 1]].tobytes(), own)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(id_col, text_col).mapInArrow(
        scan, f"doc_id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]",
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows with every secret in the text replaced by ``mark``; other texts, NULLs included, are untouched."""
    queries = [trigram_query(r.pattern) for r in rules]
    at = docs.columns.index(text_col)

    def clean(text: bytes, spans: list[tuple[int, int, int]]) -> str:
        parts, done = [], 0
        for start, _, end in spans:
            if start >= done:
                parts += [text[done:start], mark.encode()]
            done = max(done, end)
        return b"".join([*parts, text[done:]]).decode()

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(queries)
        for batch in batches:
            changed, before = {}, 0
            for data, offsets in text_slices(batch.column(at)):
                for doc, spans in slice_spans(rules, queries, index, data, offsets).items():
                    changed[before + doc] = clean(data[offsets[doc]:offsets[doc + 1]].tobytes(), spans)
                before += len(offsets) - 1
            if changed:
                column = batch.column(at)
                mask = np.zeros(len(column), bool)
                mask[list(changed)] = True
                texts = pa.array([changed[i] for i in sorted(changed)], column.type)
                columns = batch.columns
                columns[at] = pc.replace_with_mask(column, pa.array(mask), texts)
                batch = pa.RecordBatch.from_arrays(columns, schema=batch.schema)
            yield batch

    return docs.mapInArrow(redact, docs.schema)


def _of_kind(kind: str):
    return F.filter("spans", lambda s: s["kind"] == kind)


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the document table: counts by kind, a digest of the basic kinds' spans, and all spans as text."""
    found = scan_secrets(read_documents(spark, data_dir))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *(F.size(_of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
