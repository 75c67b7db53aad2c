"""Remove passages that already occur earlier in the corpus, byte for byte.

A byte goes if some string of ``length`` bytes that covers it also starts
earlier: in a document with a smaller id, or further up in the same one. A
sample of the positions is sorted and named first, and only what the names
leave open is compared by its full prefix:

1. Sample. Each ``length``-byte window picks the least of its shorter grams
   by a hash, so equal windows pick the same place within them. Consecutive
   windows with one pick form a block, one per 30 bytes of text or so.
2. Name. A block's name is a hash of its whole content. Sorted by pick and
   name, a block whose name came before is a repeat as a whole.
3. Merge. Blocks that share a pick but not a name may still hold equal
   windows, as at the ends of a repeated passage. Their windows are sorted by
   a hash of all ``length`` bytes, and every one but the first is a repeat.

Each task settles the repeats among its own documents and passes on only the
first of each kind, so a passage found in every document reaches the next
step once per task.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.sources.materialize import materialize

#: Bytes of a sampled gram; a repeat of fewer bytes never leaves a task.
_GRAM = 40
_SEGMENT = 1 << 20
_RECORDS_AT_ONCE = 500_000
_RECORD = np.dtype([("pick", "<u8"), ("name", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("windows", "<u4"), ("open", "?")])
_MARKS = "doc long, start long, past long, settled boolean"
_STEP = "bucket int, records binary, " + _MARKS


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Rolling:
    """Hashes of any stretches of one byte string, from running sums modulo 2^64."""

    _base = 0x9E3779B97F4A7C15
    _codes = np.random.default_rng(17).integers(1, 1 << 63, 256, np.uint64)
    _up = _powers(_base, _SEGMENT + 1)
    _down = _powers(pow(_base, -1, 1 << 64), _SEGMENT + 1)

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._codes[data] * self._up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, past: np.ndarray) -> np.ndarray:
        x = (self.sums[past] - self.sums[start]) * self._down[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))


def _segments(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches of a text that together hold each of its windows once."""
    for at in range(0, len(text) - length + 1, _SEGMENT - length + 1):
        yield at, np.frombuffer(text, np.uint8, min(_SEGMENT, len(text) - at), at)


def sample_blocks(doc: int, text: bytes, length: int) -> np.ndarray:
    """A record for each run of windows that pick one gram."""
    out = [np.empty(0, _RECORD)]
    for at, data in _segments(text, length):
        rolling, n = Rolling(data), len(data) - length + 1
        grams = rolling.of(np.arange(len(data) - _GRAM + 1), np.arange(_GRAM, len(data) + 1))
        # The place in the low bits makes the first of equal grams the least.
        least = grams >> np.uint64(24) << np.uint64(24) | np.arange(len(grams), dtype=np.uint64)
        width, reach = 1, length - _GRAM + 1
        while width < reach:
            step = min(width, reach - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        pick = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, pick[1:] != pick[:-1]))
        windows = np.diff(np.append(first, n))
        block = np.empty(len(first), _RECORD)
        block["pick"], block["doc"], block["start"], block["windows"] = grams[pick[first]], doc, first + at, windows
        block["name"] = rolling.of(first, first + windows + length - 1) + windows.astype(np.uint64)
        block["open"] = False
        out.append(block)
    return np.concatenate(out)


def all_windows(doc: int, text: bytes, ranges: list[tuple[int, int]], length: int) -> np.ndarray:
    """A record for each window that starts in one of the ranges."""
    out = [np.empty(0, _RECORD)]
    for at, data in _segments(text, length):
        starts = [np.arange(max(a - at, 0), min(b - at, len(data) - length + 1)) for a, b in ranges]
        start = np.concatenate([s for s in starts if len(s)] or [np.empty(0, np.int64)])
        if len(start):
            window = np.zeros(len(start), _RECORD)
            window["pick"] = window["name"] = Rolling(data).of(start, start + length)
            window["doc"], window["start"], window["windows"] = doc, start + at, 1
            out.append(window)
    return np.concatenate(out)


def settle(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort out equal names: (repeats, blocks to be compared window by window, one record per pick to pass on)."""
    records = records[np.lexsort((records["start"], records["doc"], records["name"], records["pick"]))]
    pick, name = records["pick"], records["name"]
    new_pick = np.append(True, pick[1:] != pick[:-1])[:len(records)]
    new_name = new_pick | np.append(True, name[1:] != name[:-1])[:len(records)]
    number = np.cumsum(new_pick) - 1
    names = np.bincount(number, new_name)
    divided = (names > 1) | (np.bincount(number, records["open"]) > 0)
    whole = records["windows"] > 0
    repeats = records[~new_name & whole]
    unsure = records[new_name & whole & divided[number]]
    on = records[new_pick].copy()
    on["open"] = divided
    on["windows"][divided] = 0
    return repeats, unsure, on


def _marks(records: np.ndarray, settled: bool, length: int) -> pd.DataFrame:
    """Byte ranges of repeats, or ranges of window starts still to be compared, with neighbours joined."""
    records = np.sort(records, order=["doc", "start"])
    reach = length - 1 if settled else 0
    doc, start = records["doc"], records["start"]
    past = start + records["windows"] + reach
    apart = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > past[:-1]))[:len(records)]
    first = np.flatnonzero(apart)
    return pd.DataFrame({"doc": doc[first], "start": start[first],
                         "past": np.maximum.reduceat(past, first) if len(first) else past, "settled": settled})


def _settled_rows(records: np.ndarray, buckets: int, length: int) -> Iterator[pd.DataFrame]:
    """What one task knows: marks of its own, and by bucket the records other tasks must see."""
    repeats, unsure, on = settle(records)
    for marks in (_marks(repeats, True, length), _marks(unsure, False, length)):
        if len(marks):
            yield marks.assign(bucket=marks["doc"] % buckets, records=None)
    if buckets and len(on):
        bucket = (on["pick"] % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((on["start"], on["doc"], bucket))  # in text order, positions pack well
        used, first = np.unique(bucket[order], return_index=True)
        yield pd.DataFrame({"bucket": used, "records": [zlib.compress(x.tobytes(), 1) for x in np.split(on[order], first[1:])],
                            "doc": None, "start": None, "past": None, "settled": None})


def _spread(make, buckets: int, length: int):
    """mapInPandas function: records of each row by ``make``, settled within the task."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                held.append(make(row))
                n += len(held[-1])
                if n > _RECORDS_AT_ONCE:
                    yield from _settled_rows(np.concatenate(held), buckets, length)
                    held, n = [], 0
        if n:
            yield from _settled_rows(np.concatenate(held), buckets, length)
    return spread


def _gather(length: int):
    """mapInPandas function: settle the records that all tasks sent to this partition's buckets."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in batches:
            sent = batch["records"].notna()
            held += [np.frombuffer(zlib.decompress(x), _RECORD) for x in batch["records"][sent]]
            if not sent.all():
                yield batch.loc[~sent, ["doc", "start", "past", "settled"]]
        if held:
            repeats, unsure, _ = settle(np.concatenate(held))
            yield _marks(repeats, True, length)
            yield _marks(unsure, False, length)
    return gather


def _remove(ranges: list[tuple[int, int]], text: bytes) -> tuple[int, int, bytes]:
    """(bytes removed, runs removed, what is left)."""
    kept, at, runs = [], 0, 0
    for start, past in sorted(ranges):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, past)
    kept.append(text[at:])
    left = b"".join(kept)
    return len(text) - len(left), runs, left


def _numbered(rows: DataFrame) -> DataFrame:
    """(doc_id, text, doc): ``doc`` is the id, or a number of its own for further rows of one id."""
    shared = materialize(rows.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"), "shared_ids")
    if shared.isEmpty():
        return rows.withColumn("doc", F.col("doc_id"))
    last = rows.agg(F.max("doc_id")).first()[0]
    place = Window.partitionBy("doc_id").orderBy("text")
    several = (rows.join(shared, "doc_id").withColumn("place", F.row_number().over(place))
               .withColumn("own", F.monotonically_increasing_id()))
    # Written, since these numbers depend on how the rows are dealt out.
    several = materialize(several, "shared_id_texts")
    doc = F.when(F.col("place") == 1, F.col("doc_id")).otherwise(F.col("own") + (last + 1))
    return rows.join(shared, "doc_id", "left_anti").withColumn("doc", F.col("doc_id")).unionByName(
        several.select("doc_id", "text", doc.alias("doc")))


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = 100,
                   bytes_per_bucket: int = 8_000_000) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256) for every document with an id.

    ``kept`` is what remains of the UTF-8 text, as bytes; ``n_spans`` counts
    the runs removed. Null texts count as empty. Texts shorter than
    ``length`` bytes keep everything. Of rows that share an id, all but the
    first by text count as later than every other document. So of repeated
    rows one keeps the text.
    """
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: zlib.compress((t or "").encode("utf-8", "replace")))

    rows = _numbered(docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")))
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(16, total // bytes_per_bucket)
    long_enough = rows.where(F.octet_length("text") >= length)

    blocks = long_enough.mapInPandas(
        _spread(lambda r: sample_blocks(r.doc, r.text.encode("utf-8", "replace"), length), buckets, length), _STEP)
    named = materialize(blocks.repartition(buckets, "bucket").mapInPandas(_gather(length), _MARKS), "repeats")

    ranges = F.collect_list(F.struct("start", "past")).alias("ranges")
    texts = rows.select("doc", "doc_id", packed("text").alias("packed"))
    unsure = named.where(~F.col("settled")).groupBy("doc").agg(ranges)
    windows = texts.join(unsure, "doc").select("doc", "packed", "ranges").mapInPandas(
        _spread(lambda r: all_windows(r.doc, zlib.decompress(r.packed), [(x["start"], x["past"]) for x in r.ranges], length),
                buckets, length), _STEP)
    merged = windows.repartition(buckets, "bucket").mapInPandas(_gather(length), _MARKS)

    repeated = named.union(merged).where("settled").groupBy("doc").agg(ranges)

    @F.pandas_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary,kept_sha256:string>")
    def rest(packed: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for data, of in zip(packed, ranges):
            data = zlib.decompress(data)
            removed, runs, left = _remove([(x["start"], x["past"]) for x in of] if of is not None else [], data)
            out.append((len(data), removed, runs, left, hashlib.sha256(left).hexdigest()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    found = texts.join(repeated, "doc", "left").select("doc_id", rest("packed", "ranges").alias("rest"))
    return found.select("doc_id", "rest.*")
