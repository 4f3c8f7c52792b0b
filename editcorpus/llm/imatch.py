"""I-Match fingerprints over randomised parts of a document-frequency lexicon.

Only terms in a band of document frequencies count: rarer ones are accidents
of a single text, commoner ones are in every text.  The terms of a document
that fall into a part of this lexicon are sorted and hashed together, one hash
for each part.  Parts of several densities let short and long texts keep some
hashes when a passage changes.

Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from editcorpus.operators.ranking import count_below, range_bounds

#: The lexicon's share of all documents that a term must be in.
BAND = (0.001, 0.2)
#: Random parts of the lexicon, and the shares of each that are hashed as well.
PARTS = 16
THINNED = (1, 4, 16, 64)
#: Documents ranked together by id.
RANGE_ROWS = 4096


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text, in lower case and without punctuation."""
    words = F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """``(term)``: hashes of the terms whose share of documents lies in ``band``.

    However many documents there are, their number is at most the average
    number of distinct terms of a document divided by the band's lower end.
    """
    n = docs.count()
    low, high = max(2, band[0] * n), max(2, band[1] * n)
    counts = docs.select(F.explode(terms(F.coalesce("text", F.lit("")))).alias("term")).groupBy("term").count()
    return counts.where(F.col("count").between(low, high)).select("term")


def _thinned_hashes(sorted_terms: Column) -> Column:
    """A hash of the terms for each share in ``THINNED``; null where none is left."""

    def hashed(share: int) -> Column:
        left = F.filter(sorted_terms, lambda t: F.pmod(F.shiftright(t, 20), F.lit(share)) == 0)
        return F.when(F.size(left) > 0, F.xxhash64(left).bitwiseAND(0xFFFF))

    return F.array(*[hashed(s) for s in THINNED])


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes among those that either fingerprint has; 1 for equal fingerprints."""
    pairs = F.arrays_zip(a["hashes"].alias("a"), b["hashes"].alias("b"))
    either = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(a["text"] == b["text"], 1.0).when(either > 0, equal / either).otherwise(0.0)


def fingerprint_edits(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """How far fingerprints survive an edit, and how far they tell documents apart.

    For every row: ``doc_id``, ``n_chars``, ``edited_sha256``, the fingerprints
    of the text and of its edited form, ``near_edited`` and ``near_next``.  The
    edit replaces the last quarter of the text by the start of the next
    document in the order of ids; the last one is followed by the first.  Null
    texts count as empty.  A text without lexicon terms is known by a hash of
    all its terms.  Rows with equal or null ids follow one another in any
    fixed order; other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_ranges = min(65_536, -(-rows.count() // RANGE_ROWS))
    bounds = range_bounds(rows, "doc_id", n_ranges)
    at = count_below(F.array(*[F.lit(b) for b in bounds]), F.col("doc_id")) if bounds else F.lit(0)
    ranged = rows.withColumn("range", F.coalesce(at, F.lit(0))).withColumn("tie", F.xxhash64("text"))

    # The first document of each range closes the range before it as well: one row for each range.
    firsts = ranged.groupBy("range").agg(F.min(F.struct("doc_id", "tie")).alias("first")).orderBy("range").collect()
    before = {r["range"]: firsts[i - 1]["range"] for i, r in enumerate(firsts)}
    key = docs.schema["doc_id"].dataType.simpleString()
    heads = docs.sparkSession.createDataFrame(
        [(r["range"], r["first"]["doc_id"], r["first"]["tie"], before[r["range"]]) for r in firsts],
        f"_range int, _doc {key}, _tie long, _before int",
    )
    closing = (
        ranged.join(F.broadcast(heads), (F.col("range") == F.col("_range")) & F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("tie") == F.col("_tie")))
        .dropDuplicates(["_range"])
        .select("doc_id", "text", F.col("_before").alias("range"), "tie", F.lit(1).alias("closing"))
    )
    order = Window.partitionBy("range").orderBy("closing", "doc_id", "tie")
    n_chars = F.length("text")
    kept = n_chars - F.floor(n_chars / 4)
    edited = (
        ranged.withColumn("closing", F.lit(0))
        .unionByName(closing)
        .select("*", F.row_number().over(order).alias("nth"), F.coalesce(F.lead("text").over(order), F.lit("")).alias("next"))
        .withColumn("edited", F.concat(F.substring("text", F.lit(1), kept.cast("int")), F.substring("next", F.lit(1), (n_chars - kept).cast("int"))))
    )

    # One row for each term of either text; the rows with a null term carry what describes the document.
    about = F.struct("doc_id", "n_chars", "edited_sha256")
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("text").alias("text")), F.struct(F.lit(1).alias("side"), F.col("edited").alias("text")))
    each = (
        edited.withColumn("n_chars", n_chars.cast("long"))
        .withColumn("edited_sha256", F.sha2("edited", 256))
        .select("range", "nth", "closing", about.alias("about"), F.explode(sides).alias("side"))
        .select("range", "nth", "closing", "about", "side.side", terms(F.col("side.text")).alias("terms"))
        .withColumn("all_terms", F.xxhash64(F.array_sort("terms")))
        .select("range", "nth", "side", F.struct("closing", "about", "all_terms").alias("own"), F.explode(F.concat(F.array(F.lit(None).cast("long")), "terms")).alias("term"))
        .select("range", "nth", "side", "term", F.when(F.col("term").isNull(), F.col("own")).alias("own"))
    )
    known = lexicon(docs, band).withColumnRenamed("term", "known")
    # Bounded by the band, whatever the number of documents.
    counted = each.join(F.broadcast(known), F.col("term") == F.col("known"), "left").where("known IS NOT NULL OR own IS NOT NULL")
    parts = counted.groupBy("range", "nth", "side", F.pmod("term", F.lit(PARTS)).alias("part")).agg(
        F.array_sort(F.collect_list("term")).alias("terms"), F.max("own").alias("own")
    )
    hashes = parts.select("range", "nth", "side", "own", F.struct("part", _thinned_hashes(F.col("terms")).alias("hashes")).alias("part"))
    printed = hashes.groupBy("range", "nth", "side").agg(
        F.max("own").alias("own"), F.map_from_entries(F.collect_list(F.when(F.col("part.part").isNotNull(), F.col("part")))).alias("parts")
    )
    none = F.array_repeat(F.lit(None).cast("long"), len(THINNED))
    flat = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.coalesce(F.element_at("parts", p.cast("long")), none)))
    shown = F.array_join(F.transform("hashes", lambda h: F.coalesce(F.lpad(F.lower(F.hex(h)), 4, "0"), F.lit("-"))), "")
    whole = F.when(F.size("parts") > 0, shown).otherwise(F.lower(F.hex("own.all_terms")))
    print_ = F.struct(whole.alias("text"), "hashes")
    both = (
        printed.withColumn("hashes", flat)
        .select("range", "nth", "side", "own", print_.alias("print"))
        .groupBy("range", "nth")
        .agg(
            F.max("own.closing").alias("closing"),
            F.max("own.about").alias("about"),
            F.max(F.when(F.col("side") == 0, F.col("print"))).alias("print"),
            F.max(F.when(F.col("side") == 1, F.col("print"))).alias("edited"),
        )
        .withColumn("next", F.lead("print").over(Window.partitionBy("range").orderBy("nth")))
    )
    return both.where("closing = 0").select(
        "about.*",
        F.col("print.text").alias("fingerprint"),
        F.col("edited.text").alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited")).alias("near_edited"),
        likeness(F.col("print"), F.col("next")).alias("near_next"),
    )
