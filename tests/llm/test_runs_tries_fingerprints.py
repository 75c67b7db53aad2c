"""Periodic runs, conversation tries and lexicon fingerprints against direct computation, on small made-up rows."""

from collections import defaultdict
import random

import numpy as np
from pyspark.sql import functions as F
import pytest

from accesslens.llm import conversations, lexicon_fingerprints as lexicons, periodic


def _runs_directly(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(6, 4 * period):
                found.setdefault((i, j - i + period), period)
            i = max(j, i + 1)
    return sorted((*k, p) for k, p in found.items())


def _periodic_words(r):
    words = []
    for _ in range(r.randint(1, 4)):
        part = [r.randrange(r.choice((2, 3, 50))) for _ in range(r.randint(1, r.choice((3, 10, 40))))]
        words += [part[i % len(part)] for i in range(r.randint(1, int(len(part) * r.choice((1, 3, 4.2, 6)) + 1)))]
        if r.random() < 0.3:
            words += words[-r.randint(1, len(words)):]
    return words


def test_runs_equal_direct_search():
    r = random.Random(3)
    for _ in range(500):
        words = _periodic_words(r)
        assert [tuple(x) for x in periodic.find_runs(np.array(words)).tolist()] == _runs_directly(words)


def test_periodic_texts(spark):
    r = random.Random(4)
    texts = [" \t".join(map(str, _periodic_words(r))) for _ in range(60)] + [None, "", " \n ", "é " * 9, "a b c"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("found", periodic.periodic_runs(F.col("text")))
    for row in rows.withColumn("top", periodic.strongest_run(F.col("found.runs"))).collect():
        words = (row["text"] or "").split()
        runs = _runs_directly(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert sorted(map(tuple, row["found"]["runs"])) == runs
        assert row["found"]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2])) if runs else None
        assert (row["top"] and tuple(row["top"])) == best
    assert rows.where("false").count() == 0


def _trie_directly(turns, ids):
    said = defaultdict(list, {c: [] for c in ids})
    for c, turn, role, text in turns:
        if c is not None:
            said[c].append(((turn is not None, turn or 0), role or "", text or ""))
    said = {c: [t[1:] for t in sorted(v)] for c, v in said.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, v in said.items():
        for d in range(len(v) + 1):
            members[tuple(v[:d])].append(c)
            if d:
                children[tuple(v[:d - 1])].add(tuple(v[:d]))
    below, rows = {}, set()
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = (sum(below[k][0] for k in children[node]) or 1, saved + sum(below[k][1] for k in children[node]))
        ends = tuple(sorted(c for c in members[node] if len(said[c]) == len(node)))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                  len(children[node]), *below[node], ends))
    return rows


@pytest.mark.parametrize("partitions", (1, 8))
def test_trie_equals_direct_construction(spark, partitions):
    r = random.Random(5)
    turns = [(c, t, r.choice(("user", "user", None)), r.choice(("Ja", "né", "", None)))
             for c in range(-3, 90) for t in range(r.choice((1, 2, 3, 4, 30 * (c % 40 == 0))))]
    turns += [(5, None, "user", "first"), (5, 0, "a", "b"), (5, 0, "a", "b"), (None, 0, "user", "nobody's")]
    ids = [(200,), (201,), (5,), (None,)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = conversations.prefix_trie(spark.createDataFrame([(*t, 1) for t in turns],
                                          "conv_id long, turn long, role string, text string, path int"),
                                          spark.createDataFrame(ids, "conv_id long")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len({tuple(map(str, x)) for x in found})
    assert {(*row[:7], tuple(row["ends"])) for row in found} == _trie_directly(turns, [200, 201, 5])


def test_trie_without_rows(spark):
    assert conversations.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_fingerprints(spark):
    r = random.Random(6)
    words = [f"wort{i}" for i in range(400)]
    texts = [" ".join(r.choices(words, k=120)) for _ in range(60)]
    texts += [texts[0], texts[1].upper(), texts[2] + " one more", None, "", "rare", "other"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id int, text string, term int")
    lexicon = lexicons.build_lexicon(docs, least=0.1, most=0.5)
    spread = {w: sum(w in (t or "").lower().split() for t in texts) for w in words}
    assert lexicon.count() == sum(0.1 * len(texts) <= n <= 0.5 * len(texts) for n in spread.values())
    found = {x["id"]: x["fingerprint"] for x in lexicons.lexicon_fingerprints(docs, lexicon, keys=["id"]).collect()}
    assert len(found) == len(texts) and found[60] == found[0] and found[61] == found[1] and found[63] == found[64] == [0] * 65
    pairs = [(0, 60), (2, 62), (3, 4), (65, 66), (63, 64), (63, 3)]
    rows = spark.createDataFrame([(i, found[a], found[b]) for i, (a, b) in enumerate(pairs)], "i int, a array<int>, b array<int>")
    like = {x["i"]: x["n"] for x in rows.select("i", lexicons.likeness(F.col("a"), F.col("b")).alias("n")).collect()}
    assert like[0] == like[4] == 1 and like[2] < 0.3 < like[1] <= 1 and like[3] == like[5] == 0
    assert lexicons.lexicon_fingerprints(docs.limit(0), lexicons.build_lexicon(docs.limit(0)), keys=["id"]).count() == 0
