"""Document fingerprints by I-Match with several randomised lexicons.

Terms that nearly every or hardly any document has say little about which text this is, so
only terms within a band of document frequencies (hence of IDF) are kept: the lexicon. A hash
of a text's sorted lexicon terms identifies it, but changes with any one of them. So further
hashes use random subsets of the lexicon, from coarse to fine: texts of any length have some
subset holding just a few of their terms, and that hash survives an edit elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Eight disjoint lexicon subsets at each rate, every one holding 1/8, 1/32, 1/128 or 1/512 of it.
RATES = (3, 5, 7, 9)
SUBSETS = 8
EMPTY = "0" * 8
_CELLS = 1 << 20


def terms(text: Column) -> Column:
    """Hashes of the text's distinct terms: words between spaces or line ends, in lower case."""
    words = F.array_distinct(F.split(F.replace(F.lower(text), F.lit("\n"), F.lit(" ")), " "))
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def lexicon(docs: DataFrame, low: float = 0.003, high: float = 0.1, text: str = "text") -> Column:
    """The terms found in a share of ``low`` to ``high`` of all documents, as one bit set.

    At most (terms per document / low) terms qualify, so the set's fixed size of 2^20 cells
    suits any corpus. A term that falls into the cell of another counts as in the lexicon.
    """
    spark = docs.sparkSession
    total = docs.select(F.count(F.lit(1)).alias("n")).scalar()
    found = docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    cell = F.col("term").bitwiseAND(F.lit(_CELLS - 1))
    kept = found.where(F.col("count").between(F.lit(low) * total, F.lit(high) * total)).select(
        F.shiftright(cell, 6).alias("word"), F.expr(f"shiftleft(1L, cast(term & 63 as int))").alias("bits")
    )
    words = kept.unionByName(spark.range(_CELLS // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits")))
    words = words.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("lexicon")).scalar()


def _hex(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value.bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")


def fingerprint(docs: DataFrame, lexicon: Column, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as column ``name`` (replaced if it exists).

    The string is a list of 8-digit hashes: the whole lexicon's, then one per subset, zeros
    where the text has no term. A text without any lexicon term is hashed over all its terms;
    null, empty and term-free texts share one fingerprint of zeros. Equal texts have equal
    fingerprints whatever else their rows hold.
    """
    def known(term: Column) -> Column:
        word = F.get("__lexicon", F.shiftright(term.bitwiseAND(F.lit(_CELLS - 1)), 6).cast("int"))
        return F.getbit(word, term.bitwiseAND(F.lit(63)).cast("int")) == 1

    def hashed(subset: Column) -> Column:
        found = F.xxhash64(subset)
        return F.when(found == F.xxhash64(F.array().cast("array<bigint>")), EMPTY).otherwise(_hex(found))

    def place(term: Column, rate: int) -> Column:
        return F.shiftright(term, 20).bitwiseAND(F.lit((1 << rate) - 1))

    every = docs.withColumn("__terms", F.sort_array(terms(F.coalesce(F.col(text), F.lit("")))))
    band = every.withColumn("__lexicon", lexicon).select(*every.columns, F.filter("__terms", known).alias("__band"))
    band = band.withColumn("__band", F.when(F.size("__band") == 0, F.col("__terms")).otherwise(F.col("__band")))
    # A finer rate's subsets lie within the coarser ones, so each step has fewer terms to search.
    few, hashes = "__band", [F.array(hashed(F.col("__band")))]
    for rate in RATES:
        if rate > RATES[0]:  # the coarsest rate's subsets make up the whole lexicon
            band = band.withColumn(f"__few{rate}", F.filter(few, lambda term: place(term, rate) < SUBSETS))
            few = f"__few{rate}"
        hashes.append(F.array(*[hashed(F.filter(few, lambda term: place(term, rate) == n)) for n in range(SUBSETS)]))
    return band.withColumn(name, F.array_join(F.flatten(F.array(*hashes)), "")).drop(
        "__terms", "__band", *[f"__few{rate}" for rate in RATES[1:]]
    )


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, 0 to 1: the best rate's share of equal subset hashes.

    Only subsets in which either text has terms count, and at least four of them; equal
    fingerprints are alike by 1, including those of two texts without terms.
    """
    def piece(fingerprint: Column, n: Column) -> Column:
        return F.substr(fingerprint, n * 8 + 1, F.lit(8))

    def share(rate: Column) -> Column:
        places = F.transform(F.sequence(F.lit(1), F.lit(SUBSETS)), lambda n: n + rate * SUBSETS)
        pairs = F.transform(places, lambda n: F.struct(piece(a, n).alias("a"), piece(b, n).alias("b")))
        equal = F.size(F.filter(pairs, lambda p: (p["a"] == p["b"]) & (p["a"] != EMPTY)))
        used = F.size(F.filter(pairs, lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY)))
        return equal / F.greatest(used, F.lit(4))

    return F.when(a == b, 1.0).otherwise(F.array_max(F.transform(F.sequence(F.lit(0), F.lit(len(RATES) - 1)), share)))
