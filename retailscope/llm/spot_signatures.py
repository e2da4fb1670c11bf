"""Document fingerprints from chains of content words behind common words.

Common words are spread over running text but rare in lists, menus and notices.
Each of them is an anchor, and the two content words that follow make up one
signature. A fingerprint is a text's set of signatures. Fingerprints fall into
partitions by their size, and two of them are compared only if their sizes
allow for a likeness that counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Articles, auxiliary verbs and other common words of English, German, French and Spanish.
ANCHORS = (
    "the a an is was are be to of and in that it for on with as by this "
    "der die das den und ist ein eine zu von mit nicht auf für im "
    "le la les des un une est et du en que dans pour "
    "el los las del y es por con una se su al"
).split()
#: Likeness from which on pairs are compared; sizes that rule it out give 0.
LEAST_LIKENESS = 0.1
#: Bytes of text that are ordered in one task, on average, and the largest number of such parts.
PART_BYTES = 16_000_000
MOST_PARTS = 4_096


def signatures(text: Column) -> Column:
    """Sorted distinct signatures; a text without any has one of its own."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    marked = F.regexp_replace(words, f"(?<= )(?:{'|'.join(ANCHORS)}) ", "^")
    chains = F.regexp_extract_all(marked, F.lit(r"\^(?=([^ ^]+ \^*+[^ ^]+) )"), F.lit(1))
    found = F.array_distinct(F.transform(chains, lambda c: F.pmod(F.xxhash64(F.translate(c, "^", "")), F.lit(1 << 40))))
    return F.array_sort(F.when(F.size(found) > 0, found).otherwise(F.array(F.pmod(F.xxhash64(text), F.lit(1 << 40)))))


def size_partition(found: Column) -> Column:
    """Number of the partition for sets of this size; similar sets are at most one apart at a likeness of 0.5."""
    return F.floor(F.log2(F.size(found)))


def likeness(a: Column, b: Column, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard similarity of two sets, 0 if their sizes rule out ``least``."""
    size_a, size_b = F.size(a), F.size(b)
    shared = F.size(F.array_intersect(a, b))
    possible = F.least(size_a, size_b) >= least * F.greatest(size_a, size_b)
    return F.when(possible, shared / (size_a + size_b - shared)).otherwise(0.0)


def with_next_document(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` with ``next``, the ``columns`` of the next document by falling doc_id.

    The last one is followed by the first. Documents are dealt to parts by
    ranges of doc_id; the first of each part is also put at the end of the part
    before it. Rows without an id come last, equal ids are ordered by text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(min(MOST_PARTS, 1 + size // PART_BYTES))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    shares = [(i + 1) / parts for i in range(parts)]
    tops = docs.agg(F.percentile_approx(key, shares, 100_000), F.max(key)).first()
    tops = sorted({*(tops[0] or []), tops[1]} - {None}) or [0]
    bounds = F.array(*map(F.lit, tops)).cast("array<long>")

    part = F.least(F.size(F.filter(bounds, lambda b: b < F.col("_key"))), F.lit(len(tops) - 1))
    own = F.struct(part.alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(part + 1, F.lit(len(tops))).alias("part"), F.lit(True).alias("guest"))
    places = F.when(F.array_contains(bounds, F.col("_key")), F.array(own, guest)).otherwise(F.array(own))
    rows = docs.withColumn("_key", key).withColumn("_place", F.explode(places))
    order = Window.partitionBy("_place.part").orderBy("_place.guest", F.desc("_key"), "text")
    rows = rows.withColumn("next", F.lead(F.struct(*columns)).over(order))
    return rows.where("not _place.guest").drop("_key", "_place")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike they are.

    The edited text has the beginning of the next document in place of its last
    third. Returns doc_id, text, edited, found, edited_found (signatures),
    near_edited and near_next. A missing text counts as empty; other columns of
    ``docs`` are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next_document(rows.withColumn("found", signatures(F.col("text"))), "text", "found")
    length = F.char_length("text")
    third = F.floor(length / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - third), F.substring("next.text", F.lit(1), third))
    rows = rows.select("doc_id", "text", "found", F.col("next.found").alias("next_found"), edited.alias("edited"))
    rows = rows.withColumn("edited_found", signatures(F.col("edited")))
    near = likeness(F.col("found"), F.col("edited_found")), likeness(F.col("found"), F.col("next_found"))
    return rows.select("doc_id", "text", "edited", "found", "edited_found", near[0].alias("near_edited"), near[1].alias("near_next"))
