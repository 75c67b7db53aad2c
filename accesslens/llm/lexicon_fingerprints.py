"""Document fingerprints from the informative terms of a text (I-Match).

A lexicon keeps the terms whose inverse document frequency lies in a band:
common words say little about a text, and rare ones are often typing errors or
names that an edit removes. A text's terms in the lexicon, each once, are
hashed together. One such hash breaks with the first changed term, so the
lexicon is also thinned at random, in 64 ways (Kolcz, Chowdhury and Alspector,
2004): a subset that misses the changed terms keeps its hash. Subsets of four
sizes serve short and long texts.

A set's hash is the exclusive-or of its terms' hashes. It doesn't depend on
their order, as if they had been sorted, so partial aggregation builds it next
to the scan, and one row for each text is shuffled. All steps are Spark SQL
expressions.

The lexicon can be broadcast at any corpus size: every term of it is in a fixed
share of the texts at least, so it has at most the mean number of distinct
terms of a text, divided by that share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.config import DEFAULT_CONFIG
from accesslens.llm.words import BLANK_SEPARATED
from accesslens.operators.joins import bounded_broadcast
from accesslens.sources.materialize import materialize

#: Subsets of each size; a subset of size s keeps a term with probability 4 to the power -s.
_DRAWS = 16
_SIZES = (1, 2, 3, 4)
#: Subsets of one size that must hold terms before their agreement counts in full.
_ENOUGH = 4


def distinct_terms(text: Column) -> Column:
    """Sorted hashes of the distinct lower-cased words; none for null."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), BLANK_SEPARATED.replace("[^", "["))
    return F.sort_array(F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))))


def build_lexicon(docs: DataFrame, text: str = "text", *, least: float = 0.001, most: float = 0.1) -> DataFrame:
    """(term) for every term that is in a share of the texts from ``least`` to ``most``, written once."""
    frequency = (docs.select(F.explode(distinct_terms(F.col(text))).alias("term")).groupBy("term")
                 .agg(F.count(F.lit(1)).alias("texts")))
    texts = docs.count()
    return materialize(frequency.where(F.col("texts").between(least * texts, most * texts)).select("term"), "lexicon")


def lexicon_fingerprints(docs: DataFrame, lexicon: DataFrame, *, keys: list[str], text: str = "text") -> DataFrame:
    """(*keys, fingerprint): an array of the hash of all terms and of 64 subsets; 0 for a subset without terms.

    ``keys`` must tell rows apart; equal rows give one. Columns besides them
    and the text are left out. Texts without words, null included, have only zeros.
    """
    rows = docs.select(*keys, distinct_terms(F.col(text)).alias("terms"))
    # Computed below the explode, so that no exploded row carries the terms.
    rows = rows.withColumn("_whole", F.when(F.size("terms") > 0, F.hash("terms")).otherwise(F.lit(0)))
    # The term 0 stands for the text itself, so that texts without known terms stay.
    known = lexicon.union(lexicon.sparkSession.range(1))
    known = bounded_broadcast(known, DEFAULT_CONFIG.max_broadcast_rows, same_rows_as=lexicon)
    rows = rows.select(*keys, "_whole", F.explode(F.array_append("terms", F.lit(0).cast("long"))).alias("term")).join(known, "term")
    drawn = rows.select(*keys, "_whole", *[F.when(F.col("term") != 0, F.hash("term", F.lit(k))).alias(f"_{k}")
                                           for k in range(_DRAWS)])
    subsets = [F.coalesce(F.bit_xor(F.when(F.shiftrightunsigned(f"_{k}", 32 - 2 * size) == 0, F.col(f"_{k}"))), F.lit(0))
               for size in _SIZES for k in range(_DRAWS)]
    hashed = drawn.groupBy(*keys, "_whole").agg(*[s.alias(f"s{i}") for i, s in enumerate(subsets)])
    return hashed.select(*keys, F.array("_whole", *[f"s{i}" for i in range(len(subsets))]).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: 1 for equal texts, else the largest share of equal subsets of one size.

    The share is of the subsets that hold terms of either text.
    """
    both = F.arrays_zip(a.alias("a"), b.alias("b"))
    shares = []
    for i in range(len(_SIZES)):
        held = F.filter(F.slice(both, 2 + i * _DRAWS, _DRAWS), lambda s: (s["a"] != 0) | (s["b"] != 0))
        same = F.size(F.filter(held, lambda s: s["a"] == s["b"]))
        shares.append(same / F.greatest(F.size(held), F.lit(_ENOUGH)))
    return F.when(F.get(a, F.lit(0)) == F.get(b, F.lit(0)), F.lit(1.0)).otherwise(F.greatest(*shares))
