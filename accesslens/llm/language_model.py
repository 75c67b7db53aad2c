"""Score texts by online logistic mixing of context bit predictors.

Every word has a path of bits: frequent words by a Huffman tree, all others by
its escape path and then by as many bits of their hash as the vocabulary needs.
So a text becomes a sequence of bits. Three predictors guess each bit from what
followed the same context in the training texts: one knows only the path so
far, the others also the last word or the last two. A gate, chosen by how much
evidence the contexts have, holds the weights that combine the guesses. Weights
and a final correction by confidence adapt to each text as it is read. The sum
over all bits is the text's log-probability, and per byte its compression rate.

Texts are dealt into parts and contexts into buckets, whose numbers grow with
the corpus, so no task holds all counts. All counts are those of all training
texts: each part sends every bucket its steps, with their counts, and gets back
the sums over all parts. Where no other part has seen a context, its own counts
are the sums, and only that is sent back.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import DEFLATED, Z_RLE, compressobj, crc32, decompress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from accesslens.sources.materialize import materialize

#: Stands for the end of a text in word counts; no word is empty.
END = b""

_BYTES_PER_PART = 4_000_000
_TOKENS_PER_BUCKET = 1 << 19
#: Longest path of a word. A step holds it below a key for its context, which is compared within a bucket of bounded size.
_PATH = 28
_KEY = np.uint64((1 << 28) - 1)
#: Common contexts are looked up in two steps, parted after so many bits, so that they spread over buckets.
_HEAD = 8
#: Words of a text that are scored before its weights adapt again.
_STRIDE = 32
#: Few enough for a processor's cache.
_WORDS_AT_ONCE = 2048
#: Bounds of the evidence classes: nothing seen, up to 3, up to 30, more.
_EVIDENCE = 1, 4, 31
#: First weights of the three predictors for each pair of evidence classes (last word, last two words).
_FIRST_WEIGHTS = np.array([[1 - a * (1 - b) - b, a * (1 - b), b] for a in (0, .15, .45, .8) for b in (0, .2, .5, .8)],
                          np.float32)
_BUCKETS = 24


def tokens_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts with A-Z lower-cased, an end after each text, and each text's number of tokens."""
    # Every text ends in a blank, so the last piece of each is empty and stands for its end.
    empty, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.large_string()).fill_null("")), empty, blank)
    pieces = pc.ascii_split_whitespace(spaced)
    words, text = pieces.flatten(), pc.list_parent_indices(pieces).to_numpy()
    keep = np.append(text[1:] != text[:-1], True) | (pc.binary_length(words).to_numpy() > 0)
    return words.filter(pa.array(keep)).cast(pa.large_binary()).cast(pa.binary()), np.bincount(text[keep], minlength=len(texts))


@dataclass
class WordPaths:
    """Bit paths of all words, from the highest bit of 64 down; no path begins another."""

    frequent: dict[bytes, int]
    bits: np.ndarray
    length: np.ndarray
    hash_bits: int
    #: For each frequent word and bit of its path, the log-odds of that bit among all training words.
    odds: np.ndarray

    @staticmethod
    def build(words: list[bytes], counts: list[int], escapes: int, ends: int, other_words: int) -> WordPaths:
        weights = [escapes + 1, ends + 1, *[c + 1 for c in counts]]
        # No word weighs so little that its path could exceed 28 bits.
        least = sum(weights) >> 19
        weights = [w + least for w in weights]
        n = len(weights)
        heap = [(w, s) for s, w in enumerate(weights)]
        heapq.heapify(heap)
        parent, side, weight = [0] * (2 * n - 1), [0] * (2 * n - 1), weights + [0] * (n - 1)
        sibling = [0] * (2 * n - 1)
        for made in range(n, 2 * n - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[left] = parent[right] = made
            sibling[left], sibling[right] = right, left
            side[right], weight[made] = 1, a + b
            heapq.heappush(heap, (a + b, made))
        bits, length = [0] * (2 * n - 1), [0] * (2 * n - 1)
        for at in range(2 * n - 3, -1, -1):
            length[at] = length[parent[at]] + 1
            bits[at] = bits[parent[at]] | side[at] << 64 - length[at]
        depth, parent, weight = np.array(length), np.array(parent), np.array(weight, np.float64)
        own_odds = np.log(weight / np.maximum(weight[sibling], 1)) * (2 * np.array(side) - 1)
        odds, at = np.zeros((n, _PATH), np.float32), np.arange(n)
        for _ in range(int(depth.max())):
            below = np.flatnonzero(depth[at] > 0)
            odds[below, depth[at[below]] - 1] = own_odds[at[below]]
            at[below] = parent[at[below]]
        return WordPaths({w: i for i, w in enumerate([END, *words], 1)}, np.array(bits[:n], np.uint64), depth[:n],
                         min(other_words.bit_length(), 32, _PATH - length[0]), odds)

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bits and length of each word's path, and its place among the frequent words or 0."""
        symbol = np.array([self.frequent.get(w, 0) for w in words])
        bits, length = self.bits[symbol], self.length[symbol]
        others = np.flatnonzero(symbol == 0)
        hashes = np.array([crc32(words[i]) >> 32 - self.hash_bits for i in others], np.uint64)
        if self.hash_bits:
            length[others] += self.hash_bits
            bits[others] |= hashes << (64 - length[others]).astype(np.uint64)
        return bits, length, symbol


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Steps:
    """Distinct pairs of a context's key and a path, ascending by bucket, with their numbers of training words."""

    value: np.ndarray
    bucket: np.ndarray
    counts: np.ndarray
    where: np.ndarray

    @staticmethod
    def distinct(keys: np.ndarray, bits: np.ndarray, buckets: int, trained: np.ndarray) -> Steps:
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.min_scalar_type(buckets))
        value = (keys & _KEY) << np.uint64(_PATH) | bits >> np.uint64(64 - _PATH)
        order = np.argsort(value)
        order = order[np.argsort(bucket[order], kind="stable")]
        bucket, value = bucket[order], value[order]
        new = np.append(True, (value[1:] != value[:-1]) | (bucket[1:] != bucket[:-1]))
        where = np.empty(len(order), np.int32)
        where[order] = np.cumsum(new) - 1
        return Steps(value[new], bucket[new], np.bincount(where[trained], minlength=int(new.sum())), where)

    def pieces(self) -> list[slice]:
        """The steps of each bucket."""
        starts = np.flatnonzero(np.append(True, self.bucket[1:] != self.bucket[:-1]))
        return [slice(a, b) for a, b in zip(starts, [*starts[1:], len(self.value)])]


class Part:
    """The words of some texts, in strides: first every text's first words, then the next ones."""

    def __init__(self, paths: WordPaths, texts: pa.Array):
        tokens, self.sizes = tokens_of(texts)
        tokens = tokens.dictionary_encode()
        self.words, self.odds, word = tokens.dictionary.to_pylist(), paths.odds, tokens.indices.to_numpy()
        place = np.arange(len(word)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        last, before = np.full_like(word, word[-1]), np.full_like(word, word[-1])
        last[1:], before[2:] = word[:-1], word[:-2]
        last[place == 0] = before[place <= 1] = word[-1]
        order = np.argsort(place // _STRIDE, kind="stable")
        self.word, self.last, self.before, self.stride = word[order], last[order], before[order], (place // _STRIDE)[order]
        self.text = np.repeat(np.arange(len(texts)), self.sizes)[order]
        self.path_bits, self.path_length, symbol = paths.of(self.words)
        self.bits, self.length, self.symbol = self.path_bits[self.word], self.path_length[self.word], symbol[self.word]
        names = pd.util.hash_array(np.array([w.decode() for w in self.words], object), categorize=False)
        self.after_one = _mixed(names[self.last] + np.uint64(1))
        self.after_two = _mixed(self.after_one + names[self.before])

    def shared_steps(self, buckets: int, trained: np.ndarray) -> Steps:
        """What follows one word and two words, and how often words outside the tree share a path.

        ``where`` has each word's first and second step after one word, the step of its path alone, and its first and
        second step after two words. A context that may fill more than half a bucket is common: its words are frequent.
        """
        frequent, drop = self.path_length <= buckets.bit_length(), np.uint64(64 - _HEAD)
        self.common = frequent[self.last]
        self.common_pair = self.common & frequent[self.before]
        every, other = np.arange(len(self.word)), np.flatnonzero(self.symbol == 0)
        asked = [(2, other, _mixed(self.bits[other]), np.zeros(len(other), np.uint64))]
        for row, context, common in (0, self.after_one, self.common), (3, self.after_two, self.common_pair):
            tail = np.flatnonzero(common & (self.length > _HEAD))
            head = self.bits[tail] >> drop
            asked += [(row, every, context, np.where(common, self.bits >> drop << drop, self.bits)),
                      (row + 1, tail, _mixed(context[tail] + head + np.uint64(1)), self.bits[tail] << np.uint64(_HEAD))]
        rows, words, keys, bits = zip(*asked)
        steps = Steps.distinct(np.concatenate(keys), np.concatenate(bits), buckets, trained[np.concatenate(words)])
        where = np.zeros((5, len(self.word)), np.int32)
        for row, word, step in zip(rows, words, np.split(steps.where, np.cumsum([len(w) for w in words[:-1]]))):
            where[row, word] = step
            if word is every:
                where[row + 1] = step
        return Steps(steps.value, steps.bucket, steps.counts, where)

    def log_probability(self, last: np.ndarray, after_one: np.ndarray, last_two: np.ndarray, after_two: np.ndarray,
                        rate: float = 0.002) -> np.ndarray:
        """Natural log-probability of each text's paths.

        ``after_one[s, i]`` counts the training words that follow step ``s`` for at least ``i`` bits; ``last`` has each
        word's first and second step. ``last_two`` and ``after_two`` are the same for the last two words; without
        common pairs, one step will do.
        """
        last_two = np.atleast_2d(last_two)
        n_texts = len(self.sizes)
        weights = [np.tile(w, n_texts) for w in _FIRST_WEIGHTS.T]
        correction = np.zeros(n_texts * _BUCKETS, np.float32)
        total = np.zeros(n_texts)
        ends = np.union1d(np.searchsorted(self.stride, np.arange(self.stride[-1] + 2)), np.arange(0, len(self.word), _WORDS_AT_ONCE))
        for first, end in zip(ends, ends[1:]):
            length = self.length[first:end]
            word = np.repeat(np.arange(first, end), length)
            level = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
            sign = (self.bits[word] >> (63 - level).astype(np.uint64) & np.uint64(1)).astype(np.float32) * 2 - 1
            start, left = self.text[first], int(self.text[end - 1]) + 1 - self.text[first]
            text, second, second_of_two = self.text[word] - start, *(c[word] & (level >= _HEAD) for c in (self.common, self.common_pair))
            seen, gate = [self.odds[self.symbol[word], level]], text
            for counts, row, at in ((after_one, last[second.astype(np.int8), word], level - _HEAD * second),
                                    (after_two, last_two[second_of_two.astype(np.int8), word], level - _HEAD * second_of_two)):
                cell = row * np.int64(_PATH + 1) + at
                both, taken = counts.ravel()[cell].astype(np.float32), counts.ravel()[cell + 1].astype(np.float32)
                seen.append(np.log((taken + np.float32(0.4)) / (both - taken + np.float32(0.4))) * sign)
                gate = gate * 4 + sum((both >= least).view(np.int8) for least in _EVIDENCE)
            here = [w[start * 16:(start + left) * 16] for w in weights]
            fix = correction[start * _BUCKETS:(start + left) * _BUCKETS]
            mixed = sum(w[gate] * g for w, g in zip(here, seen))
            bucket = text * _BUCKETS + np.clip(mixed * 2 + _BUCKETS / 2, 0, _BUCKETS - 1).astype(np.int64)
            mixed = np.clip(mixed + fix[bucket], -20, 20)
            against = np.exp(-mixed * sign)
            total[start:start + left] -= np.bincount(text, np.log1p(against), left)
            miss = sign * against / (1 + against)
            for w, guess in zip(here, seen):
                w += np.float32(rate) * np.bincount(gate, miss * guess, left * 16).astype(np.float32)
            fix += np.float32(rate) * np.bincount(bucket, miss, left * _BUCKETS).astype(np.float32)
        return total


def _compress(numbers: np.ndarray) -> bytes:
    """Compressed by runs and by how frequent each byte is; keys and counts have no other repeats worth a search."""
    packer = compressobj(1, DEFLATED, 15, 9, Z_RLE)
    return packer.compress(numbers.tobytes()) + packer.flush()


def _pack(counts: np.ndarray) -> tuple[bytes, bytes]:
    """Counts as single bytes, compressed since most are small, and those of 255 or more apart."""
    return _compress(np.minimum(counts, 255).astype(np.uint8)), counts[counts >= 255].astype(np.int64).tobytes()


def _unpack(small: bytes, large: bytes) -> np.ndarray:
    counts = np.frombuffer(decompress(small), np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(large, np.int64)
    return counts


def _by_byte(numbers: np.ndarray) -> bytes:
    """Compressed with all lowest bytes first, since the high ones are mostly zero."""
    return _compress(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)


def _from_bytes(packed: bytes) -> np.ndarray:
    return np.frombuffer(decompress(packed), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _pack_steps(values: np.ndarray) -> tuple[bytes, bytes]:
    """Differences of the ascending keys, and the paths."""
    return (_by_byte(np.diff(values >> np.uint64(_PATH), prepend=np.uint64(0))),
            _by_byte(values << np.uint64(64 - _PATH) >> np.uint64(64 - _PATH)))


def _unpack_steps(keys: bytes, paths: bytes) -> np.ndarray:
    return np.cumsum(_from_bytes(keys), dtype=np.uint64) << np.uint64(_PATH) | _from_bytes(paths)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = tokens_of(batch["text"])[0].value_counts()
        yield pa.record_batch({"word": counts.field("values"), "n": counts.field("counts")})


_ASKED = "part long, bucket long, keys binary, paths binary, small binary, large binary"
_FOUND = "part long, bucket long, shared binary, leave binary, small binary, large binary"


def _binary(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())


def _ask(paths, buckets: int):
    def ask(texts: pa.Table) -> pa.Table:
        part = Part(paths.value, texts["text"].combine_chunks())
        steps = part.shared_steps(buckets, texts["trained"].to_numpy()[part.text])
        pieces = steps.pieces()
        values, counts = [_pack_steps(steps.value[p]) for p in pieces], [_pack(steps.counts[p]) for p in pieces]
        return pa.table({"part": pa.array([texts["part"][0].as_py()] * len(pieces), pa.int64()),
                         "bucket": pa.array([int(steps.bucket[p.start]) for p in pieces], pa.int64()),
                         "keys": _binary([v[0] for v in values]), "paths": _binary([v[1] for v in values]),
                         "small": _binary([c[0] for c in counts]), "large": _binary([c[1] for c in counts])})
    return ask


#: Half powers of two. Guesses follow the logarithm of a count, so the words that leave a path are rounded to these.
_ROUNDED = np.rint(2 ** (np.arange(80) / 2) - 1).astype(np.int64)


def add_up(steps: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each of the ascending distinct steps, how many words follow it for at least 0, 1, ... bits."""
    follow = np.empty((_PATH + 1, len(steps)), np.int32 if counts.sum() < 1 << 31 else np.int64)
    follow[_PATH] = counts
    for bit in range(_PATH - 1, -1, -1):
        place = steps >> np.uint64(_PATH - bit)
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        follow[bit] = np.repeat(np.add.reduceat(counts, starts), np.diff(starts, append=len(steps)))
    return follow


def _first_of_node(steps: np.ndarray) -> np.ndarray:
    """For each bit, which of the ascending steps have parted from the one before; all others have its counts."""
    parted = np.frexp((steps[1:] ^ steps[:-1]).astype(np.float64))[1]
    return np.arange(_PATH)[:, None] >= np.append(0, np.maximum(_PATH - parted, 0))[None, :len(steps)]


def _answer(asked: pa.Table) -> pa.Table:
    steps = [_unpack_steps(*s) for s in zip(asked["keys"].to_pylist(), asked["paths"].to_pylist())]
    own = [_unpack(*c) for c in zip(asked["small"].to_pylist(), asked["large"].to_pylist())]
    distinct, where = np.unique(np.concatenate(steps), return_inverse=True)
    follow = add_up(distinct, np.bincount(where, np.concatenate(own), len(distinct)).astype(np.int64))
    leave = np.zeros((_PATH, len(distinct)), np.uint8)
    for bit in range(_PATH):
        n = follow[bit] - follow[bit + 1]
        some = np.flatnonzero(n)
        leave[bit, some] = np.rint(2 * np.log2(n[some] + np.float32(1)))
    shared, left, packed, end = [], [], [], 0
    for values, counts in zip(steps, own):
        end += len(values)
        mine = where[end - len(values):end]
        # Where nobody else has seen the context, the part's own counts are all there are.
        key = values >> np.uint64(_PATH)
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        more = follow[0, mine] > np.repeat(np.add.reduceat(counts, starts), np.diff(starts, append=len(values)))
        shared.append(_compress(np.packbits(more)))
        left.append(_compress(leave[:, mine[more]][_first_of_node(values[more])]))
        packed.append(_pack(follow[_PATH, mine[more]]))
    return pa.table({"part": asked["part"], "bucket": asked["bucket"], "shared": _binary(shared), "leave": _binary(left),
                     "small": _binary([p[0] for p in packed]), "large": _binary([p[1] for p in packed])})


def _all_counts(steps: Steps, found: pa.Table) -> np.ndarray:
    """The part's own counts, replaced by the sums over all parts where others have seen the context."""
    follow = np.empty((len(steps.value), _PATH + 1), np.float32)
    found = found.sort_by("bucket").select(["shared", "leave", "small", "large"])
    for piece, row in zip(steps.pieces(), found.to_pylist()):
        values, here = steps.value[piece], follow[piece]
        more = np.unpackbits(np.frombuffer(decompress(row["shared"]), np.uint8), count=len(values)).astype(bool)
        if not more.all():
            here[~more] = add_up(values[~more], steps.counts[piece][~more]).T
        first = _first_of_node(values[more])
        sums = np.empty((_PATH + 1, first.shape[1]), np.int64)
        sums[_PATH] = _unpack(row["small"], row["large"])
        # Steps that part later than a bit share the number sent for the first of them.
        leave = _ROUNDED[np.frombuffer(decompress(row["leave"]), np.uint8)]
        sums[:-1] = leave[np.cumsum(first) - 1].reshape(first.shape)
        for bit in range(_PATH - 1, -1, -1):
            sums[bit] += sums[bit + 1]
        here[more] = sums.T
    return follow


def _score(paths, logs, buckets: int, schema: pa.Schema):
    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        if not len(texts):
            return schema.empty_table()
        # Longest first, so the texts that still have words in a late stride lie together.
        texts = texts.sort_by([("n_bytes", "descending")])
        part = Part(paths.value, texts["text"].combine_chunks())
        trained = texts["trained"].to_numpy()[part.text]
        steps = part.shared_steps(buckets, trained)
        follow = _all_counts(steps, found)
        n = len(part.sizes)
        total = part.log_probability(steps.where[:2], follow, steps.where[3:], follow) / np.log(10)
        # A word outside the tree has its share of the training words with the same path; unseen words have one share.
        others = np.flatnonzero(part.symbol == 0)
        same = follow[steps.where[2, others], _PATH].astype(np.float64)
        total -= np.bincount(part.text[others], np.log10(same + 1), n)
        others = others[np.argsort(part.text[others], kind="stable")]
        ends = np.append(0, np.cumsum(np.bincount(part.text[others], minlength=n)))
        words = pa.array(part.words, pa.binary()).take(pa.array(part.word[others]))
        values = {"n_tokens": pa.array(part.sizes),
                  "in_tree": pa.array(np.bincount(part.text, logs.value[part.symbol] > 0, n).astype(np.int64)),
                  "log_counts": pa.array(np.bincount(part.text, logs.value[part.symbol], n)), "log_bits": pa.array(total),
                  "others": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words)}
        return pa.table({c: values.get(c, texts[c] if c in texts.column_names else None) for c in schema.names})
    return score


def score_texts(docs: DataFrame, train: Column, *, doc_id: str = "doc_id", text: str = "text",
                tree_words: int = 1 << 16) -> DataFrame:
    """Score every row of ``docs`` by a model of the rows for which ``train`` is true.

    Returns (doc_id, trained, n_bytes, n_tokens, n_known, train_tokens,
    base_score, score, bits_per_byte). Tokens are the words with A-Z
    lower-cased and one end. ``base_score`` is the log10 probability by token
    counts alone, with one added to each count and one token for all unseen
    words; ``score`` is the model's. Null and empty texts have only their
    end. Without training rows every token is unseen. ``tree_words`` words
    have Huffman paths; the others' paths are longer, but their contexts count alike.
    """
    spark = docs.sparkSession
    trained = F.coalesce(train, F.lit(False))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), trained.alias("trained"))
    vocabulary = materialize(rows.where("trained").select("text").mapInArrow(_count_words, "word binary, n long")
                             .groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    known, tokens = vocabulary.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = (vocabulary.where(F.col("word") != F.lit(END)).orderBy(F.col("n").desc(), "word").limit(tree_words).toPandas())
    words, counts = [bytes(w) for w in top["word"]], [int(n) for n in top["n"]]
    ends = vocabulary.where(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rest_tokens, rest_words = tokens - ends - sum(counts), max(known - 1, 0) - len(words)
    paths = spark.sparkContext.broadcast(WordPaths.build(words, counts, rest_tokens, ends, rest_words))
    logs = spark.sparkContext.broadcast(np.log10(np.array([1, ends + 1, *[c + 1 for c in counts]], np.float64)))

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    size = rows.agg(F.coalesce(F.sum(n_bytes.cast("long")), F.lit(0))).first()[0]
    buckets = tokens // _TOKENS_PER_BUCKET + 1
    # Parts follow from the rows' values, so both readings of a text agree on its part.
    texts = rows.select("*", n_bytes.alias("n_bytes"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // _BYTES_PER_PART + 1)).alias("part"))
    found = (texts.groupBy("part").applyInArrow(_ask(paths, buckets), _ASKED)
             .groupBy("bucket").applyInArrow(_answer, _FOUND))
    schema = StructType([texts.schema[c] for c in ("doc_id", "trained", "n_bytes")])
    for name, kind in (("n_tokens", "long"), ("in_tree", "long"), ("log_counts", "double"), ("log_bits", "double"),
                       ("others", ArrayType(BinaryType()))):
        schema = schema.add(name, kind)
    scored = (texts.groupBy("part").cogroup(found.groupBy("part"))
              .applyInArrow(_score(paths, logs, buckets, to_arrow_schema(schema)), schema))

    # Written, the row numbers are fixed, so repeated ids cannot mix their words.
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    others = (scored.select("row", F.explode("others").alias("word")).join(vocabulary, "word")
              .groupBy("row").agg(F.count(F.lit(1)).alias("n_seen"), F.sum(F.log10(F.col("n") + 1)).alias("log_seen"),
                                  F.sum(F.log10("n")).alias("log_shares")))
    result = scored.join(others, "row", "left").select(
        "doc_id", "trained", "n_bytes", "n_tokens", (F.col("in_tree") + F.coalesce("n_seen", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("log_seen", F.lit(0.0))
         - F.col("n_tokens") * float(np.log10(tokens + known + 1))).alias("base_score"),
        (F.col("log_bits") + F.coalesce("log_shares", F.lit(0.0))).alias("score"))
    return result.withColumn("bits_per_byte", -F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1)))
