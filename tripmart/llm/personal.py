"""Personal data: patterns propose overlapping spans, boosted trees on format and context choose among them.

Everything runs as column expressions: a document's spans are arrays, and the
trained trees become nested conditions, so texts are read once and never moved.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.rows import read_documents, text_or_empty
from tripmart.session import shared_dir

KINDS = ("email", "ip", "card", "phone")
SPAN = "struct<start:int,end:int,value:string>"

# Strict formats.  Possessive parts keep the search linear on long runs; an address may begin
# inside a run of its characters only where the match before it ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
LONG_NUMBER = r"[0-9](?:[\x20-]?[0-9]){6,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Loose formats, for spans that the strict ones miss: numbers in groups, and addresses spelled out.
LOOSE_NUMBER = r"(?<![0-9A-Za-z+.])[(]?[0-9]{2,6}(?:[\x20()./-]{1,2}[0-9]{2,6}){1,5}(?![0-9A-Za-z])"
LOOSE_EMAIL = r"[A-Za-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]{1,63}){1,4}"
CONTEXT = 24
# Items whose states are gathered at once, and characters in which a text is cut to look around spans.
BLOCK = 256
CHUNK = 4096


def bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed only once however often it is used."""
    return F.transform(F.array(value), use)[0]


def scan(items: Column, first: Column, step) -> Column:
    """For each item the state that ``step(state before, item)`` gives, starting from ``first``.

    States are gathered block by block, so a text with very many items takes time in proportion.
    """
    last = lambda states: F.element_at(states, -1)
    block = lambda all_items, k: F.slice(all_items, k * BLOCK + 1, F.lit(BLOCK))
    within = lambda before, own: F.aggregate(own, F.array(before), lambda done, item: F.concat(done, F.array(step(last(done), item))))
    number = lambda all_items: F.sequence(F.lit(0), F.floor(F.size(all_items) / BLOCK).cast("int"))
    states = bound(items, lambda whole: F.aggregate(
        number(whole), F.array(F.array(first)),
        lambda done, k: F.concat(done, F.array(within(last(last(done)), block(whole, k))))))
    return F.flatten(F.transform(states, lambda own: F.slice(own, F.lit(2), F.size(own))))


def spans_of(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap, as (start, end, value) in code points.

    Splitting gives the gaps between matches; running sums of gap and match
    lengths give the places.
    """
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.transform(gaps, F.length), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def step(before: Column, pair: Column) -> Column:
        begin = before["end"] + pair["gap"]
        return F.struct(begin.alias("start"), (begin + F.length(pair["hit"])).alias("end"), pair["hit"].alias("value"))

    start = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("value"))
    return scan(F.filter(pairs, lambda p: p["hit"].isNotNull()), start, step)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit fits: from the right, every second digit counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_card(span: Column) -> Column:
    digits = _digits(span["value"])
    return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)


def strict_spans(text: Column) -> dict[str, Column]:
    """Spans of each kind that match its format and pass its checks."""
    none = F.array().cast(f"array<{SPAN}>")
    octet = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return {
        "email": F.when(text.contains("@"), spans_of(text, EMAIL)).otherwise(none),
        "ip": F.filter(spans_of(text, IP), lambda s: s["value"].rlike(rf"^{octet}(\.{octet}){{3}}$")),
        "card": F.filter(spans_of(text, CARD), _is_card),
        "phone": F.when(text.contains("+"), F.filter(
            spans_of(text, PHONE), lambda s: F.length(_digits(s["value"])).between(8, 15))).otherwise(none),
    }


def with_context(text: Column, spans: Column) -> Column:
    """The spans with up to ``CONTEXT`` characters of the text on either side."""
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / CHUNK).cast("int")),
                         lambda k: F.substring(text, k * CHUNK + 1, F.lit(CHUNK)))

    def piece(cut: Column, start: Column, length: Column) -> Column:
        """A short piece of the text, which lies in one or two chunks."""
        k = F.floor(start / CHUNK).cast("int")
        return F.substring(F.concat(F.get(cut, k), F.coalesce(F.get(cut, k + 1), F.lit(""))), start % CHUNK + 1, length)

    first = lambda s: F.greatest(s["start"] - CONTEXT, F.lit(0))
    return bound(chunks, lambda cut: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        piece(cut, first(s), s["start"] - first(s)).alias("before"), piece(cut, s["end"], F.lit(CONTEXT)).alias("after"))))


def proposals(text: Column) -> Column:
    """Every span that a strict or loose pattern proposes, checked or not, with the text around it."""
    none = F.array().cast(f"array<{SPAN}>")
    numbers = F.concat(*(spans_of(text, p) for p in (IP, PHONE, LOOSE_NUMBER, LONG_NUMBER)))
    return with_context(text, F.concat(
        F.when(text.contains("@"), spans_of(text, EMAIL)).otherwise(none),
        F.when(text.rlike(r"[\[(]at[\])]"), spans_of(text, LOOSE_EMAIL)).otherwise(none),
        F.when(text.rlike("[0-9]{2}"), numbers).otherwise(none)))


def features(span: Column) -> dict[str, Column]:
    """What the trees see of a span: its format, and the text around it."""
    value, before, after = span["value"], F.lower(span["before"]), span["after"]
    digits = F.length(_digits(value))
    found = {
        "digits": digits,
        "groups": F.size(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))),
        "others": F.length(value) - digits,
        "parentheses": value.contains("(").cast("int"),
        "at_sign": value.rlike(r"@|[\[(]at[\])]").cast("int"),
        "dots": F.length(F.regexp_replace(value, "[^.]", "")),
        "first_digit": F.coalesce(F.substring(_digits(value), 1, 1).try_cast("int"), F.lit(-1)),
        "named": before.rlike(r"(phone|call|tel|fax|mobile|card|visa|mail|contact|address)\W{0,3}$").cast("int"),
        "joined_before": before.rlike(r"[\p{L}0-9_=\"'/-]$").cast("int"),
        "joined_after": after.rlike(r"^[\p{L}0-9_=\"'/-]").cast("int"),
        "digits_near": F.length(_digits(F.concat(before, after))),
    }
    return {name: c.cast("double") for name, c in found.items()}


def marked(spans: Column, strict: Column) -> Column:
    """The spans by start, each with ``hit``: whether it overlaps a strict one.

    Sorted together, a span is hit by a strict one before it that ends after
    its start, or by one after it that starts before its end.
    """
    far = 2 ** 31 - 1
    fields = ("start", "end", "value", "before", "after")
    both = F.sort_array(F.concat(
        F.transform(strict, lambda s: F.struct(
            s["start"].alias("start"), F.lit(0).alias("own"), s["end"].alias("end"), *(F.lit("").alias(f) for f in fields[2:]))),
        F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(1).alias("own"), *(s[f].alias(f) for f in fields[1:])))))
    before = lambda sorted_spans: scan(sorted_spans, F.lit(0), lambda reach, s: F.when(s["own"] == 0, F.greatest(reach, s["end"])).otherwise(reach))
    after = lambda sorted_spans: F.reverse(scan(F.reverse(sorted_spans), F.lit(far), lambda least, s: F.when(s["own"] == 0, s["start"]).otherwise(least)))
    hits = lambda sorted_spans: F.zip_with(before(sorted_spans), after(sorted_spans), lambda reach, least: F.struct(
        reach.alias("reach"), least.alias("least")))
    found = bound(both, lambda sorted_spans: F.zip_with(sorted_spans, hits(sorted_spans), lambda s, near: F.struct(
        s["own"].alias("own"), *(s[f].alias(f) for f in fields),
        ((near["reach"] > s["start"]) | (near["least"] < s["end"])).alias("hit"))))
    return F.filter(found, lambda s: s["own"] == 1)


def outermost(spans: Column) -> Column:
    """Distinct spans that lie in no other one."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["value"].alias("value"))))
    first = F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("end"), F.lit("").alias("value"), F.lit(-1).alias("reach"), F.lit(True).alias("inside"))
    found = scan(ordered, first, lambda before, s: F.struct(
        s["start"].alias("start"), (-s["back"]).alias("end"), s["value"].alias("value"),
        F.greatest(before["reach"], -s["back"]).alias("reach"), (before["reach"] >= -s["back"]).alias("inside")))
    return F.filter(found, lambda s: ~s["inside"])


def _tree(node, seen: Column, names: list[str]) -> Column:
    """A trained tree as nested conditions on the struct of features."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(seen[names[split.featureIndex()]] <= float(split.threshold()),
                  _tree(node.leftChild(), seen, names)).otherwise(_tree(node.rightChild(), seen, names))


@dataclass
class SpanModel:
    """Boosted trees, and the margin from which a proposed span is taken."""

    trees: list
    weights: list[float]
    names: list[str]
    threshold: float

    def takes(self, seen: Column) -> Column:
        margins = [_tree(t, seen, self.names) * w for t, w in zip(self.trees, self.weights)]
        return reduce(lambda a, b: a + b, margins) >= self.threshold


def lowest_threshold(scored: list[tuple[float, int, int]], precision: float) -> float:
    """The lowest score from which at least ``precision`` of the spans are right; infinite if there is none.

    Each score comes once, with the number of right spans and of all spans that have it.
    """
    best, right, taken = math.inf, 0, 0
    for score, hits, spans in sorted(scored, reverse=True):
        right, taken = right + hits, taken + spans
        if right >= precision * taken:
            best = score
    return best


def counted_spans(docs: DataFrame, text_col: str = "text", most: int | None = None, id_col: str = "doc_id") -> DataFrame:
    """What the trees learn from: each combination of features, label and fold once, with its number of ``spans``.

    All proposed spans of all texts are counted, unless ``most`` asks for fewer.
    These are then chosen by a hash of document and span, so they are spread
    evenly and the same in every run.  A proposal is right (label 1) if it
    overlaps a span of a strict format that passes its checks.
    """
    text = F.col("text")
    spans = (docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
             .filter(text.rlike(r"[0-9]{2}|@|[\[(]at[\])]"))
             .select(F.xxhash64("doc_id", "text").alias("doc"), marked(proposals(text), F.concat(*strict_spans(text).values())).alias("proposed"))
             .select("doc", F.explode("proposed").alias("span")))
    if most is not None:
        spans = spans.orderBy(F.xxhash64("doc", "span.start", "span.end", "span.value")).limit(most)
    seen = features(F.col("span"))
    return spans.select(F.col("span.hit").cast("int").alias("label"), (F.pmod(F.xxhash64("span"), F.lit(5)) == 0).alias("held_out"),
                        *(c.alias(name) for name, c in seen.items())).groupBy("label", "held_out", *seen).agg(F.count(F.lit(1)).alias("spans"))


def train(docs: DataFrame, text_col: str = "text", most: int | None = None, precision: float = 0.98,
          id_col: str = "doc_id") -> SpanModel | None:
    """Fit the trees on the proposed spans of all texts; None where these don't hold both right and wrong ones.

    Spans that look alike are learned from as one row that weighs as much as all
    of them.  A fifth of the proposals is held out to set the threshold.
    """
    shared_dir(docs.sparkSession)
    counted = counted_spans(docs, text_col, most, id_col)
    names = [c for c in counted.columns if c not in ("label", "held_out", "spans")]
    rows = counted.sortWithinPartitions("label", "held_out", *names).checkpoint()
    if rows.filter("NOT held_out").select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows.withColumn("weight", F.col("spans").cast("double")))
    fitted = GBTClassifier(maxIter=8, maxDepth=4, maxBins=256, seed=7, labelCol="label", weightCol="weight").fit(vectors.filter("NOT held_out"))
    held = (fitted.transform(vectors.filter("held_out")).groupBy(vector_to_array("rawPrediction")[1].alias("score"))
            .agg(F.sum(F.col("label") * F.col("spans")), F.sum("spans")).collect())
    return SpanModel([t._call_java("rootNode") for t in fitted.trees], list(fitted.treeWeights), names,
                     lowest_threshold([tuple(r) for r in held], precision) - 1e-9)


def _kind(value: Column) -> Column:
    digits = F.length(_digits(value))
    return (F.when(value.rlike(r"@|[\[(]at[\])]"), "email").when(value.rlike(f"^{IP}$"), "ip")
            .when(digits >= 16, "card").otherwise("phone"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       model: SpanModel | None = None) -> DataFrame:
    """Personal data of every document: ``doc_id``, an array of strict spans for each of ``KINDS``, and ``added``.

    Strict spans always count.  ``added`` holds the further proposals that
    ``model`` takes and that overlap no strict span, as (kind, start, end); of
    spans inside one another the longest counts.
    Places are code points, ends exclusive.  A NULL or empty text has no spans.
    """
    text = F.col("text")
    found = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")).select(
        "doc_id", "text", *(spans.alias(kind) for kind, spans in strict_spans(text).items()))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    if model is None or math.isinf(model.threshold):
        return found.select("doc_id", *KINDS, none.alias("added"))
    free = found.select("doc_id", *KINDS, F.filter(
        marked(proposals(text), F.concat(*KINDS)), lambda s: ~s["hit"]).alias("free"))
    seen = F.transform("free", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        F.struct(*(c.alias(name) for name, c in features(s).items())).alias("seen")))
    taken = free.select("doc_id", *KINDS, seen.alias("seen")).select(
        "doc_id", *KINDS, F.filter("seen", lambda s: model.takes(s["seen"])).alias("taken"))
    return taken.select("doc_id", *KINDS, F.transform(outermost(F.col("taken")), lambda s: F.struct(
        _kind(s["value"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("added"))


def run_find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the document table: counts by kind, a digest of the strict spans, and all spans as text."""
    docs = read_documents(spark, data_dir)
    found = find_personal_data(docs, model=train(docs))
    listed = lambda kind, spans: F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    places = lambda kind: F.array_sort(F.concat(
        F.transform(F.col(kind), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))),
        F.transform(F.filter("added", lambda s: s["kind"] == kind), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))))
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.array_join(F.concat(*(listed(k, F.col(k)) for k in KINDS)), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*(listed(k, places(k)) for k in KINDS)), ",").alias("spans"))
