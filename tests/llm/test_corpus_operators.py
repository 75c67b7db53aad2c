"""Corpus operators against brute force, on small made-up rows that include odd ones."""

from collections import Counter
import random
import re
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash

from accesslens.llm import (decontaminate, language_model, lattice, mixing, passages, personal, quality, sharding, simhash,
                            urls)
from accesslens.llm.components import connected_components
from accesslens.llm.unions import merge_groups
from accesslens.llm.words import count_words, lower_ascii_words

DOCS = "doc_id long, text string, source string, shard string, contamination int"


def _texts(n=120, seed=1):
    """Random prose with exact and near copies, shared passages, blanks and nulls."""
    r = random.Random(seed)
    words = [w + x for w in "al be cö da ET fi go hu".split() for x in "n r st mé".split()]
    base = [" ".join(r.choices(words, k=r.randint(1, 90))) for _ in range(n)]
    shared = " ".join(r.choices(words, k=40))
    for i in range(0, n, 5):
        base[i] = base[i] + "\n" + shared
        base[i + 1] = base[i]
        base[i + 2] = base[i] + " end"
    base[3:9:2] = None, "", " \t\n"
    return base


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, (None, "a", "a", "a", "b", "c")[i % 6], "x", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def rows(docs):
    return {r["doc_id"]: r for r in docs.collect()}


def _groups(ids, linked):
    group = np.arange(len(ids))
    a, b = np.nonzero(linked)
    return dict(zip(ids, np.array(ids)[merge_groups(group, a, b)].tolist()))


def test_components(spark):
    r = random.Random(2)
    pairs = [(r.randrange(200), r.randrange(200)) for _ in range(130)] + [(0, i) for i in range(200, 260)] + [(5, 5), (7, None)]
    linked = np.zeros((260, 260), bool)
    for a, b in pairs[:-1]:
        linked[a, b] = True
    want = _groups(list(range(260)), linked)
    got = {x["node"]: x["component"] for x in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {n: want[n] for a, b in pairs[:-2] if a != b for n in (a, b)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_contamination_equals_direct_search(spark, docs, rows):
    items = [(1, rows[0]["text"]), (2, "ALN"), (3, None), (4, ""), (None, rows[12]["text"]), (2, "bér, ber")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    for per_pass in (decontaminate.WORDS_PER_PASS, 3):
        found = decontaminate.find_contamination(docs, benchmark, words_per_pass=per_pass)
        for r in found.collect():
            text, hit, ids = words(rows[r["doc_id"]]["text"]), set(), set()
            for item, item_text in items:
                w = words(item_text)
                n = min(13, len(w))
                for i in range(len(w) - n + 1 if n else 0):
                    for j in range(len(text) - n + 1):
                        if text[j:j + n] == w[i:i + n]:
                            hit |= set(range(j, j + n))
                            ids |= {str(item)} if item is not None else set()
            got = r["contamination"]
            assert (got["n_words"], got["n_hit"], got["items"]) == (len(text), len(hit), sorted(ids))
            assert got["contaminated"] == (bool(hit) and 20 * len(hit) >= len(text))
    clean = decontaminate.drop_contaminated(docs, benchmark.where("false"))
    assert clean.columns == docs.columns and clean.count() == docs.count()


@pytest.mark.parametrize("tree_size", [2000, 7])
def test_simhash_groups_equal_all_pairs(spark, docs, rows, tree_size, monkeypatch):
    monkeypatch.setattr(simhash.near_fingerprints, "__kwdefaults__",
                        {**simhash.near_fingerprints.__kwdefaults__, "tree_size": tree_size})
    got = {r["doc_id"]: r for r in simhash.simhash_groups(docs).collect()}
    for i in (0, 3, 4, 17):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), rows[i]["text"] or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 4]).encode(), 42) for k in range(max(1, len(w) - 3))] if w else []
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i]["fingerprint"] % (1 << 64) == want
    ids = sorted(got)
    prints = np.array([got[i]["fingerprint"] for i in ids]).view(np.uint64)
    want = _groups(ids, np.bitwise_count(prints[:, None] ^ prints) <= 4)
    assert {i: got[i]["component_id"] for i in ids} == want
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 7), (None, "a", "b", "b", "b", "b", "b")[i % 7 - 1], "x", 1) for i in range(4000)]
    docs = spark.createDataFrame(rows, DOCS)
    limits = mixing.mix_thresholds(docs, count_words(F.col("text")))
    got = {r["source"]: r for r in limits.collect()}
    sizes = Counter()
    for r in rows:
        sizes[r[2]] += r[0] % 7
    assert {s: r["source_size"] for s, r in got.items()} == sizes
    assert sum(r["target"] for r in got.values()) == pytest.approx(sum(sizes.values()))
    assert all(r["target"] <= 3 * r["source_size"] for r in got.values())
    mix = mixing.take_mix(docs, count_words(F.col("text")))
    assert mix.columns == docs.columns
    taken = Counter()
    for r in mix.collect():
        taken[r["source"]] += r["doc_id"] % 7
    assert all(abs(taken[s] - r["target"]) <= 6 for s, r in got.items())
    assert mixing.take_mix(docs.where("false"), count_words(F.col("text"))).count() == 0


def test_shards_are_even_and_keep_the_mixture(docs):
    everything = docs.union(docs.where("doc_id < 10"))  # repeated rows
    got = sharding.shard_documents(everything, 7, rows_per_bucket=9).collect()
    assert len(got) == 130
    by_shard = {}
    for r in got:
        by_shard.setdefault(r["shard"], []).append(r)
    assert {len(x) for x in by_shard.values()} <= {18, 19}
    for x in by_shard.values():
        assert sorted(r["slot"] for r in x) == list(range(len(x)))
        assert 7 <= sum(r["source"] == "a" for r in x) <= 11
    assert sharding.assign_shards(docs.where("false"), 7).count() == 0


@pytest.mark.parametrize("cell_size", [2000, 5])
def test_vector_links_equal_all_pairs(spark, cell_size):
    r = np.random.default_rng(4)
    x = r.normal(size=(150, 24))
    x[50:90] = x[7] + 0.1 * r.normal(size=(40, 24))
    x[90:100] = x[8]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(200 + i, v) for i, v in enumerate(odd)],
                                    "vec_id long, embedding array<double>")
    got = {g["vec_id"]: g for g in lattice.near_duplicate_vectors(vectors, cell_size=cell_size).collect()}
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    want = _groups(list(range(150)), linked)
    assert {i: got[i]["component_id"] for i in range(150)} == want
    assert sum(got[i]["n_links"] for i in range(150)) >= 0.9 * (linked.sum() - 150)
    assert all(got[i]["n_links"] <= linked[i].sum() - 1 for i in range(150))
    assert all(got[200 + i]["n_links"] == 0 and got[200 + i]["component_id"] == 200 + i for i in range(6))


def test_lattice_recall_at_the_threshold():
    r = np.random.default_rng(6)
    x = r.normal(size=(1500, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    side = r.normal(size=x.shape)
    side -= (side * x).sum(axis=1)[:, None] * x
    y = 0.9 * x + np.sqrt(0.19) * side / np.linalg.norm(side, axis=1)[:, None]
    a, b = (lattice.LatticeHash().cells(v) for v in (x, y))
    assert (a[:, :, :, None] == b[:, :, None, :]).any(axis=(1, 2, 3)).mean() > 0.95


@pytest.mark.parametrize("rows", [8_000, 60_000, 500_000, 2_000_000, 20_000_000])
def test_finer_cells_for_larger_tables(rows):
    """Pairs with cosine 0.9 still meet, while a vector meets a bounded number of unrelated ones."""
    random, hashing = np.random.default_rng(3), lattice.for_rows(rows)
    x = lattice.unit_rows(random.normal(size=(1500, 64)))
    away = random.normal(size=x.shape)
    away = lattice.unit_rows(away - (away * x).sum(axis=1, keepdims=True) * x)
    a, b = (np.concatenate([hashing.cells(v[i:i + 500]) for i in (0, 500, 1000)]) for v in (x, 0.9 * x + 0.19 ** 0.5 * away))
    assert np.mean([len(np.intersect1d(p, q)) > 0 for p, q in zip(a, b)]) > 0.92
    shared = np.unique(a, return_counts=True)[1]
    assert (shared * (shared - 1.0)).sum() / 2 / len(x) ** 2 * rows < 200


def test_nearest_lattice_point():
    r = np.random.default_rng(8)
    x = r.normal(size=(50, 8)) * 2
    near = lattice.nearest_e8(x)
    assert (near.sum(axis=1) % 2 == 0).all()
    for moved in lattice._shortest_vectors():
        assert (((x - near) ** 2).sum(axis=1) <= ((x - near - moved) ** 2).sum(axis=1) + 1e-9).all()


def test_large_benchmarks_are_searched_block_by_block(spark, docs, rows, monkeypatch):
    """Each block's hits are written before the next block's tables are built, and together they equal one pass."""
    items = spark.createDataFrame([(i, rows[i]["text"]) for i in (0, 10, 20, 31)], "item_id long, text string")
    want = sorted(map(str, decontaminate.find_contamination(docs, items, window=5).collect()))
    events = []
    for name in ("search_tables", "materialize"):
        def noted(*args, made=getattr(decontaminate, name), name=name):
            events.append(name)
            return made(*args)
        monkeypatch.setattr(decontaminate, name, noted, raising=False)
    found = decontaminate.find_contamination(docs, items, window=5, words_per_pass=1)
    assert events == ["materialize"] + ["search_tables", "materialize"] * 4
    assert sorted(map(str, found.collect())) == want


def test_disguised_identifiers_map_back_to_the_source():
    # Made-up identifiers.
    cases = {"write jo.doe [at] example (dot) com now": "jo.doe [at] example (dot) com", "jo at example dot com": "jo at example dot com",
             "call plus one two zero two five five five zero one two three ok": "plus one two zero two five five five zero one two three",
             "host １９２.168.0.1, ok": "１９２.168.0.1", "jоe@exаmple.com": "jоe@exаmple.com",
             "at 192 dot 168 dot one dot seven ok": "192 dot 168 dot one dot seven",
             "card 4111 one 111 1111 1111 ok": "4111 one 111 1111 1111",
             "at 10.0.0.one, ok": "10.0.0.one", "(one.2.3.4)": "one.2.3.4",
             "ask jane.doe at example.com.": "jane.doe at example.com", "jane at mail.example dot com": "jane at mail.example dot com"}
    for text, want in cases.items():
        assert [(text[a:b], d) for a, b, _, d in personal.find_spans(text)] == [(want, True)]
    assert personal.find_spans("jоhn@example.com, a@b.c") == [(0, 16, 0, True), (2, 16, 0, False), (18, 23, 0, False)]
    for text in (None, "", "look at example.com, one two", "in 2020 at example.com", "etc. at example.com", "meet at the dot", "1.2.3.999", "4111 1111 1111 1112"):
        assert personal.find_spans(text) == []
    text = "a@b.c@d.e 1.2.3.4.5.6.7.8; 4111-1111 1111 1111; +1 (202) 555-0123"
    assert [(text[a:b], personal.KINDS[k]) for a, b, k in personal.plain_spans(text)] == [
        ("a@b.c", "email"), ("1.2.3.4", "ip"), ("5.6.7.8", "ip"), ("4111-1111 1111 1111", "card"), ("+1 (202) 555-0123", "phone")]


def test_quality_model_tells_noise_from_prose(spark):
    good = [t for t in _texts(100, 3) if t and t.strip()]
    bad = [re.sub(r"\w+", lambda m: m[0].upper() + "!!", t) for t in _texts(100, 4) if t and t.strip()]
    half = len(good) // 2
    model = quality.fit_lines(good[:half] + bad[:half], np.array([1] * half + [0] * half))
    assert model.text_scores(good[half:]).min() > 0.7 and model.text_scores(bad[half:]).max() < 0.3
    assert model.text_scores([None, "", " \n"]).tolist() == [0, 0, 0]
    empty = spark.createDataFrame([], "doc_id long, text string, label int")
    assert quality.fit_quality(empty).text_scores(["some words"])[0] == 0.5


def test_line_marginals_equal_enumeration():
    score, alike = np.array([0.3, -1.2, 2.0, 0.7]), 0.9
    total, good = 0, np.zeros(4)
    for labels in np.ndindex(2, 2, 2, 2):
        y = np.array(labels)
        p = np.exp(score @ y + alike * (y[1:] == y[:-1]).sum())
        total, good = total + p, good + p * y
    got, _ = quality.marginals(np.concatenate([score, [0.5]]), alike, np.array([4, 0, 1]))
    assert np.allclose(got[:4], good / total) and np.isclose(got[4], 1 / (1 + np.exp(-0.5)))


def test_repeated_passages_equal_direct_search(docs, rows):
    got = {r["doc_id"]: r for r in passages.remove_repeats(docs).collect()}
    seen = set()
    for i in sorted(rows):
        data = (rows[i]["text"] or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = True
            seen.add(data[s:s + 100])
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int(np.sum(gone & ~np.append(False, gone[:-1])[:len(gone)]))
        assert (bytes(got[i]["kept"]), got[i]["n_removed"], got[i]["n_spans"]) == (left, gone.sum(), runs)


def test_language_model_scores(spark, docs, rows):
    scores = language_model.score_texts(docs, F.col("doc_id") % 7 != 2, tree_words=10).collect()
    tokens = {i: re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "").split() + [""] for i, r in rows.items()}
    counts = Counter(w for i, t in tokens.items() if i % 7 != 2 for w in t)
    n, v = sum(counts.values()), len(counts)
    for r in scores:
        t = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), n)
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in t))
    assert sum(r["score"] for r in scores if not r["trained"]) > sum(r["base_score"] for r in scores if not r["trained"])


def test_language_model_is_a_probability():
    """Over all paths, the chances of a text's first word or end sum to one."""
    paths = language_model.WordPaths.build([b"a", b"b", b"c"], [5, 2, 1], 1, 3, 0)
    part = language_model.Part(paths, pa.array(["", "a", "b", "c", "other"]))
    r, trained = np.random.default_rng(1), np.ones(len(part.word), bool)
    one = part.shared_steps(1, trained)
    two = language_model.Steps.distinct(part.after_two, part.bits, 1, trained)
    after_one, after_two = (language_model.add_up(s.value, r.integers(0, 9, len(s.value))).T.copy() for s in (one, two))
    first = np.append(True, part.text[1:] != part.text[:-1])
    for name in ("word", "stride", "text", "bits", "length", "symbol", "common"):
        setattr(part, name, getattr(part, name)[first])
    assert np.exp(part.log_probability(one.where[:, first], after_one, two.where[first], after_two, rate=0)).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("buckets", [1, 5])
def test_language_model_counts_word_pairs_of_all_parts(buckets):
    r = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(r.choices(words, [1 / (i + 1) for i in range(60)], k=r.randrange(40))) for _ in range(90)]
    trained = [i % 7 != 2 for i in range(90)]
    counts = Counter(w for t in texts for w in t.split())
    paths = SimpleNamespace(value=language_model.WordPaths.build([w.encode() for w in counts], list(counts.values()), 0, 90, 0))
    pairs = Counter(p for t, known in zip(texts, trained) if known for p in zip(["", *t.split()], [*t.split(), ""]))
    tables = [pa.table({"text": texts[k::3], "trained": trained[k::3], "part": [k] * 30}) for k in range(3)]
    asked = pa.concat_tables([language_model._ask(paths, buckets)(t) for t in tables])
    found = pa.concat_tables([language_model._answer(asked.filter(pc.equal(asked["bucket"], b))) for b in range(buckets)])
    for k, table in enumerate(tables):
        part = language_model.Part(paths.value, table["text"].combine_chunks())
        steps = part.shared_steps(buckets, np.array(trained[k::3])[part.text])
        follow = language_model._all_counts(steps, found.filter(pc.equal(found["part"], k)))
        got = follow[np.where(part.common & (part.length > 8), steps.where[1], steps.where[0]), -1]
        names = [w.decode() for w in part.words]
        assert got.tolist() == [pairs[names[a], names[b]] for a, b in zip(part.last, part.word)]


@pytest.mark.parametrize("buckets", [1, 300])
def test_language_model_counts_what_follows_two_words_in_all_parts(buckets):
    """Each text is in a part of its own, so nothing is known about two words but from other parts."""
    r = random.Random(6)
    words = [f"w{i}" for i in range(600)]
    texts = [" ".join(r.choices(words, [1 / (i + 1) ** 2 for i in range(600)], k=80)) for _ in range(30)]
    counts = Counter(w for t in texts for w in t.split())
    paths = SimpleNamespace(value=language_model.WordPaths.build([w.encode() for w in counts], list(counts.values()), 0, 30, 0))
    triples = Counter(p for t in texts[1:] for p in zip(["", "", *t.split()], ["", *t.split()], [*t.split(), ""]))
    tables = [pa.table({"text": [t], "trained": [k > 0], "part": [k]}) for k, t in enumerate(texts)]
    asked = pa.concat_tables([language_model._ask(paths, buckets)(t) for t in tables])
    found = pa.concat_tables([language_model._answer(asked.filter(pc.equal(asked["bucket"], b))) for b in set(asked["bucket"].to_pylist())])
    part = language_model.Part(paths.value, pa.array(texts[:1]))
    steps = part.shared_steps(buckets, np.zeros(len(part.word), bool))
    follow = language_model._all_counts(steps, found.filter(pc.equal(found["part"], 0)))
    names = [w.decode() for w in part.words]
    got = follow[np.where(part.common_pair & (part.length > 8), steps.where[4], steps.where[3]), -1]
    expected = [triples[names[a], names[b], names[c]] for a, b, c in zip(part.before, part.last, part.word)]
    long_paths = part.common_pair & (part.length > 8)
    assert got.tolist() == expected and sum(expected) > 0 and (buckets == 1 or long_paths.any())


def test_language_model_sends_large_counts_in_few_bytes():
    """Hundreds of words leave each path at several bits; parts need no more than a few bytes for all of them."""
    n = 4000
    steps = np.unique(np.random.default_rng(7).integers(0, 1 << 28, n, np.uint64))
    packed = *language_model._pack_steps(steps), *language_model._pack(np.full(len(steps), 120))
    asked = pa.table({"part": [0, 1], "bucket": [0, 0]} | {c: pa.array([v, v], pa.binary()) for c, v in zip(("keys", "paths", "small", "large"), packed)})
    found = language_model._answer(asked)
    assert sum(len(v) for c in found.column_names[2:] for v in found[c].to_pylist()) < 2 * 10 * n
    own = language_model.Steps(steps, np.zeros(len(steps), np.uint8), np.full(len(steps), 120), None)
    follow = language_model._all_counts(own, found.slice(0, 1))
    assert (follow[:, -1] == 240).all()
    assert follow == pytest.approx(2 * language_model.add_up(steps, own.counts).T, rel=0.2)


def test_language_model_tokens():
    texts = [None, "", " ", "  a  B\x0b\x0cC ", "É x Éa b\x1cc\x85d\x00", "x", "\n\nq", "a\tb  "]
    tokens, sizes = language_model.tokens_of(pa.array(texts, pa.string()))
    expected = [lower_ascii_words(t) + [b""] for t in texts]
    assert (tokens.to_pylist(), sizes.tolist()) == (sum(expected, []), [len(e) for e in expected])


def test_language_model_knows_the_contexts_of_rare_words(spark):
    """Each word always has the same successor, and only one word is frequent enough for the tree."""
    r = random.Random(4)
    texts = [" ".join(f"w{(start + k) % 400}" for k in range(60)) for start in r.choices(range(400), k=300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = [s for s in language_model.score_texts(docs, F.col("doc_id") >= 30, tree_words=1).collect() if not s["trained"]]
    assert len(held_out) == 30
    assert sum(s["score"] for s in held_out) > 0.5 * sum(s["base_score"] for s in held_out)


def test_urls_by_rule_and_alias(spark):
    pages = spark.createDataFrame([
        (1, "https://X.example.net/a#top", '<link rel="canonical" href="https://bad.example/p/1">'), (2, "http://bad.example/p/1", None),
        (3, "https://y.example.net/", "<META http-equiv='refresh' content='0; url=//bad.example/p/1'>"), (4, "https://z.example.net", ""),
        (5, "http://good.example/q", '<link href="http://w.example.net/b" rel=canonical>'), (6, "http://w.example.net/b", None),
        (7, None, None), (8, "no host", "x"), (9, "http://notbad.example/p/1", None), (10, "http://a.bad.example/p/ok/1?u=://", None)],
        "page_id int, url string, html string")
    redirects = spark.createDataFrame([("http://w.example.net/b", "http://bad.example/p/2")], "a string, b string")
    got = {r["page_id"]: (r["verdict"], r["decided_by"]) for r in urls.judge_urls(
        pages, ["good.example/", "bad.example/p/ok/"], ["bad.example/p/"], redirects=redirects).collect()}
    default = ("allow", "default")
    assert got == {1: ("block", "alias"), 2: ("block", "rule"), 3: ("block", "alias"), 4: default, 5: ("allow", "rule"),
                   6: ("allow", "alias"), 7: default, 8: default, 9: default, 10: ("allow", "rule")}
