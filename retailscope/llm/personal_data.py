"""Personal data in texts: strict formats, and candidates that boosted trees accept.

Four strict formats always count. Looser generators propose further spans,
which may overlap. Those with evidence of their own count too: addresses with a
spelled-out at sign, numbers of a national number plan, and what the words before
announce. Each candidate is described by a few features of its format and
context, so there are few different descriptions. Boosted trees learn, from
counts of all candidates by description, how likely one of them is evident or
part of a strict match, and a threshold on the precision at each score, for each
kind, selects the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# A match starts where a run of its characters starts or the last match ended, and runs are
# taken whole, so that the time to search a text stays in proportion to its length.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Generators of candidates, by the kind that they count as.
CANDIDATES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?:(?:\.| \. | ?(?:\(dot\)|\[dot\]) ?)[A-Za-z0-9-]++)++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"(?:\+|\()?[0-9](?:[\x20().-]{0,2}[0-9]){8,}+",
}
_CONTEXT = {"email": "mail|contact|write", "card": "card|visa|pay|account", "phone": "tel|phone|call|fax|mobile"}
#: An address with a spelled-out at sign and a top-level domain of letters.
_SPELLED_OUT = r"[(\[]at[)\]].*[^A-Za-z0-9-][A-Za-z]{2,}$"
#: National numbers: area code after a 0, pairs of digits, and three, three and four digits.
_NUMBER_PLANS = (
    r"^(?:\(0[1-9][0-9]{1,4}\) ?|0[1-9][0-9]{1,4}[ -])[0-9]{3,4}[ -]?[0-9]{2,5}$"
    r"|^0[1-9]([ .-])[0-9]{2}(?:\1[0-9]{2}){3}$"
    r"|^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}$"
)
_SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"
FEATURES = ("kind", "length", "separated", "announced", "joined")
#: Matches that are listed at once.
BLOCK = 128
#: Share of the accepted candidates that are expected to be personal data.
PRECISION = 0.95


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Matches from left to right, with the characters before each of them.

    Adding to a list copies it, so matches are listed by blocks. A text with very
    many of them takes time in proportion to their number.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("piece"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def from_place(at: Column, found: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(found).alias("found")).cast(f"struct<at:int,found:{found}>")

    def step(state: Column, part: Column) -> Column:
        piece, value = part["piece"], part["value"]
        begin = state["at"] + F.char_length(piece)
        end = begin + F.coalesce(F.char_length(value), F.lit(0))
        span = F.struct(
            F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), value.alias("value"), F.right(piece, F.lit(12)).alias("before")
        )
        return F.struct(end.alias("at"), F.when(value.isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span))).alias("found"))

    def block(state: Column, parts: Column) -> Column:
        own = F.aggregate(parts, from_place(state["at"], _SPANS), step)
        return _let(own, lambda o: F.struct(o["at"].alias("at"), F.concat(state["found"], F.array(o["found"])).alias("found")))

    def blocks(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)), lambda i: F.slice(parts, i, F.lit(BLOCK)))

    return F.flatten(F.aggregate(_let(parts, blocks), from_place(F.lit(0), f"array<{_SPANS}>"), block, lambda state: state["found"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.char_length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.char_length(_digits(value)).between(10, 15)
    return F.lit(True)


def strict_spans(text: Column) -> Column:
    """Spans of the four strict formats, by start, then kind."""
    possible = {"email": text.contains("@"), "phone": text.contains("+")}
    found = []
    for kind in KINDS:
        spans = F.filter(_matches(text, kind, PATTERNS[kind]), partial(_valid, kind))
        found.append(F.when(possible.get(kind, text.rlike("[0-9]")), spans).otherwise(F.array().cast(_SPANS)))
    return _ordered(F.concat(*found))


def _ordered(spans: Column) -> Column:
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), rank(s).alias("b"), s["end"].alias("c"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def _announced(candidate: Column) -> Column:
    announced = F.lit(False)
    for kind, words in _CONTEXT.items():
        announced = announced | ((candidate["kind"] == kind) & F.lower(candidate["before"]).rlike(words))
    return announced


def _evident(candidate: Column) -> Column:
    """Whether a candidate is personal data by evidence that the strict formats have no part in."""
    kind, value = candidate["kind"], candidate["value"]
    planned = ((kind == "email") & value.rlike(_SPELLED_OUT)) | ((kind == "phone") & value.rlike(_NUMBER_PLANS))
    return planned | ((kind != "card") & _announced(candidate) & ((kind == "email") | F.char_length(_digits(value)).between(9, 15)))


def _described(candidate: Column) -> Column:
    """Features of a candidate; each has a handful of values."""
    value, before = candidate["value"], F.lower(candidate["before"])
    return F.concat_ws(
        "|",
        candidate["kind"],
        F.least(F.char_length(_digits(value)), F.lit(20)).cast("string"),
        value.rlike("[ ()-]").cast("string"),
        _announced(candidate).cast("string"),
        before.rlike(r"[^\s]$").cast("string"),
    )


def _with_candidates(docs: DataFrame) -> DataFrame:
    loose = [F.when(F.col("_text").rlike("[0-9@]|at[)\\]]"), _matches(F.col("_text"), k, p)).otherwise(F.array().cast(_SPANS)) for k, p in CANDIDATES.items()]
    rows = docs.withColumn("_text", F.coalesce(F.col("text"), F.lit("")))
    return rows.withColumn("_strict", strict_spans(F.col("_text"))).withColumn("_loose", F.concat(*loose))


def _overlaps(spans: str, other: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < other["end"]) & (other["start"] < s["end"]))


def accepted_descriptions(docs: DataFrame, precision: float = PRECISION) -> list[str]:
    """Descriptions of candidates that the trees accept; there are some hundreds at most."""
    rows = _with_candidates(docs.select("text"))
    right = lambda c: (_evident(c) | _overlaps("_strict", c)).cast("double")
    labelled = F.transform("_loose", lambda c: F.struct(_described(c).alias("description"), right(c).alias("label")))
    counts = rows.select(F.inline(labelled)).groupBy("description", "label").agg(F.count("*").cast("double").alias("n"))
    parts = F.split("description", "[|]")
    counts = counts.select("*", *(parts[i].alias(f) for i, f in enumerate(FEATURES))).cache()
    try:
        if counts.select("label").distinct().count() < 2:
            return sorted(r.description for r in counts.where("label = 1").select("description").collect())
        names = [f"{f}_index" for f in FEATURES]
        indexed = StringIndexer(inputCols=list(FEATURES), outputCols=names, stringOrderType="alphabetAsc").fit(counts).transform(counts)
        rows = VectorAssembler(inputCols=names, outputCol="features").transform(indexed)
        trees = GBTClassifier(weightCol="n", maxIter=8, maxDepth=3, seed=1).fit(rows)
        scored = trees.transform(rows).withColumn("score", vector_to_array("probability")[1])
        falling = Window.partitionBy("kind").orderBy(F.desc("score"))
        share = F.sum(F.col("n") * F.col("label")).over(falling) / F.sum("n").over(falling)
        chosen = scored.withColumn("share", share).where(F.col("share") >= precision)
        return sorted(r.description for r in chosen.select("description").distinct().collect())
    finally:
        counts.unpersist()


def find_personal_data(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """The columns of ``docs`` with ``strict`` and ``spans``, all spans found, by start.

    A span has kind, start and end, in code points, the end exclusive. Evident and accepted
    candidates that overlap a strict span add nothing and are left out. A
    missing text counts as empty. Columns of ``docs`` with these names are
    replaced.
    """
    accepted = F.array(*map(F.lit, accepted_descriptions(docs, precision))).cast("array<string>")
    more = F.filter("_loose", lambda c: (_evident(c) | F.array_contains(accepted, _described(c))) & ~_overlaps("_strict", c))
    short = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    rows = _with_candidates(docs).withColumn("spans", short(_ordered(F.concat("_strict", more)))).withColumn("strict", short(F.col("_strict")))
    return rows.drop("_text", "_strict", "_loose")


def redact(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets."""
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        clear = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], clear, mark).alias("out"))

    done = F.aggregate("spans", start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    clean = F.when(F.size("spans") > 0, done).otherwise(text).alias("text")
    found = find_personal_data(docs.select("text", F.struct("*").alias("_row")), precision)
    return found.select(*(clean if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns))
