"""Find benchmark passages in training texts by Wu-Manber multi-pattern search.

Both sides are split into words: runs of ASCII letters and digits and of any
non-ASCII characters, with A-Z lower-cased. Every run of ``window`` words of
a benchmark item is a pattern; an item with fewer words is one pattern. The
search slides over a text's words. A shift table says how far the last
``block`` words allow it to jump, the bucket of a possible suffix lists the
patterns that end so, and a direct comparison confirms each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.sources.materialize import materialize

#: Bytes that separate words become blanks; A-Z become a-z.
_TO_WORDS = bytes(ord(chr(b).lower()) if chr(b).isascii() and chr(b).isalnum() else b if b >= 0x80 else 0x20
                  for b in range(256))

#: Most benchmark words whose patterns are broadcast at once, at about 1.1 KB a word in every Python worker;
#: larger benchmarks are searched in several passes.
WORDS_PER_PASS = 250_000

HITS = "n_words long, hits array<struct<first:int,past:int>>, items array<string>"


def search_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_TO_WORDS).split() if text else []


@dataclass(frozen=True)
class _Patterns:
    """Search tables for patterns of one length."""

    length: int
    block: int
    shift: dict[tuple[bytes, ...], int]
    ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], frozenset[str]]]

    @staticmethod
    def build(length: int, patterns: dict[tuple[bytes, ...], frozenset[str]], block: int = 3) -> _Patterns:
        block = min(block, length)
        shift: dict[tuple[bytes, ...], int] = {}
        ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], frozenset[str]]] = {}
        for pattern, items in patterns.items():
            for last in range(block, length + 1):
                piece = pattern[last - block:last]
                shift[piece] = min(shift.get(piece, length), length - last)
            ending.setdefault(pattern[length - block:], {})[pattern] = items
        return _Patterns(length, block, shift, ending)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, frozenset[str]]]:
        """(first word, word past the end, items) of every occurrence."""
        past, skip = self.length, self.length - self.block + 1
        while past <= len(words):
            piece = tuple(words[past - self.block:past])
            step = self.shift.get(piece, skip)
            if step == 0:
                items = self.ending[piece].get(tuple(words[past - self.length:past]))
                if items is not None:
                    yield past - self.length, past, items
                step = 1
            past += step


def search_tables(items: list[tuple[str | None, str | None]], window: int) -> list[_Patterns]:
    """Tables for all windows of the (id, text) items, one per pattern length."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item_id, text in items:
        words = search_words(text)
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if length else 0):
            owners = by_length.setdefault(length, {}).setdefault(tuple(words[i:i + length]), set())
            if item_id is not None:
                owners.add(item_id)
    return [_Patterns.build(n, {p: frozenset(ids) for p, ids in patterns.items()})
            for n, patterns in sorted(by_length.items())]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, past in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(past, out[-1][1]))
        else:
            out.append((first, past))
    return out


def _passes(benchmark: DataFrame, item_id: str, text: str, words_per_pass: int):
    """The benchmark's items in blocks of bounded size, streamed to the driver."""
    block, n = [], 0
    for item in benchmark.select(F.col(item_id).cast("string"), text).toLocalIterator():
        block.append((item[0], item[1]))
        n += len(search_words(item[1]))
        if n >= words_per_pass:
            yield block
            block, n = [], 0
    if block:
        yield block


def _search(tables):
    @F.pandas_udf(f"struct<{HITS}>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for text in texts:
                words = search_words(text)
                spans, items = [], set()
                for patterns in tables.value:
                    for first, past, owners in patterns.find(words):
                        spans.append((first, past))
                        items |= owners
                found.append((len(words), [{"first": a, "past": b} for a, b in _merged(spans)], sorted(items)))
            yield pd.DataFrame(found, columns=["n_words", "hits", "items"])
    return search


def _search_blocks(docs: DataFrame, text: str, blocks: Iterator[list], window: int) -> DataFrame:
    """``docs`` with the hits of all blocks in ``_found``. Each block's hits are written before the next one's tables are built."""
    context = docs.sparkSession.sparkContext
    rows = materialize(docs.select(F.struct("*").alias("doc"), _search(context.broadcast([]))(F.col(text))["n_words"].alias("n_words"),
                                   F.monotonically_increasing_id().alias("row")), "searched-texts")
    written = []
    for block in blocks:
        tables = context.broadcast(search_tables(block, window))
        # Called nondeterministic, the search is not repeated for the filter.
        found = rows.select("row", _search(tables).asNondeterministic()(F.col("doc")[text]).alias("found"))
        written.append(materialize(found.where(F.size("found.hits") > 0).select("row", "found.hits", "found.items"), "passage-hits"))
        tables.destroy()
    hits = reduce(DataFrame.union, written).groupBy("row").agg(
        *[F.flatten(F.collect_list(c)).alias(c) for c in ("hits", "items")])
    return rows.join(hits, "row", "left").select("doc.*", F.struct(
        "n_words", *[F.coalesce(c, F.array().cast(hits.schema[c].dataType)).alias(c) for c in ("hits", "items")]).alias("_found"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = 13, share: float = 0.05,
                       words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """``docs`` with a struct column ``contamination`` (an existing column of that name is replaced).

    Its fields: ``n_words``; ``n_hit``, the words inside any occurrence of a
    pattern; ``hits``, the merged word spans; ``items``, the sorted ids (as
    strings) of items with an occurrence; ``contaminated``, true if words are
    hit and they make up at least ``share`` of the text.

    A null or empty text has no words and is clean. Null or wordless items
    have no patterns; an item without an id still hits words. Items with the
    same id count once. An empty benchmark leaves every text clean. One of more
    than ``words_per_pass`` words is searched in passes, whose hits are written
    to the session's checkpoint folder.
    """
    blocks = _passes(benchmark, item_id, item_text, words_per_pass)
    first, second = next(blocks, []), next(blocks, None)
    if second is None:
        tables = docs.sparkSession.sparkContext.broadcast(search_tables(first, window))
        found, hits = docs.withColumn("_found", _search(tables)(F.col(text))), F.col("_found.hits")
    else:
        found, hits = _search_blocks(docs, text, chain([first, second], blocks), window), _merge_spans(F.col("_found.hits"))
    n_words, items = F.col("_found.n_words"), F.col("_found.items")
    n_hit = F.aggregate(hits, F.lit(0).cast("long"), lambda n, s: n + s["past"] - s["first"])
    return found.withColumn("contamination", F.struct(
        n_words.alias("n_words"), n_hit.alias("n_hit"), hits.alias("hits"),
        F.array_sort(F.array_distinct(items)).alias("items"),
        ((n_hit > 0) & (n_hit / F.greatest(n_words, F.lit(1)) >= share)).alias("contaminated"))).drop("_found")


def _merge_spans(spans: Column) -> Column:
    @F.pandas_udf("array<struct<first:int,past:int>>")
    def merge(rows: pd.Series) -> pd.Series:
        return pd.Series([[{"first": a, "past": b} for a, b in _merged([(s["first"], s["past"]) for s in row])]
                          for row in rows])
    return merge(spans)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that ``find_contamination`` leaves clean, with their own columns."""
    found = find_contamination(docs.select(F.struct("*").alias("doc"), F.col(settings.pop("text", "text")).alias("text")),
                               benchmark, **settings)
    return found.where(~F.col("contamination.contaminated")).select("doc.*")
