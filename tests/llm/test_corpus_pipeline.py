"""The pipeline on made-up documents: junk, copies and benchmark passages go, clean texts stay, odd rows do no harm."""

import random
import tempfile

from pyspark.sql import functions as F
import pytest

import corpus_pipeline
from accesslens.llm import jobs, lattice, sharding, simhash, urls

#: Extra columns whose names the stages might use themselves.
CLASHING = ("id", "of", "doc", "n", "bucket", "hash", "rank", "copy", "turn", "shard", "first", "copies", "contamination")
WORDS = [a + b for a in "al be cö da et fi go hu".split() for b in "n r st mé".split()]


def _prose(r, n=60):
    return ".\n".join(" ".join(r.choices(WORDS, k=10)) for _ in range(n // 10))


@pytest.fixture(scope="module")
def folder(spark):
    r = random.Random(5)
    texts = {i: _prose(r) for i in range(40)}
    texts |= {i: _prose(r).upper().replace(" ", "!! $$ ") for i in range(40, 60)}  # junk
    texts |= {60: texts[3], 61: texts[3], 62: _prose(r, 100_000), 63: None, 64: "", 65: texts[7] + "\nend"}
    rows = [(i, t, "en", ("a", "b", None)[i % 3], None) for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[5:6] * 2, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(0, 60, 2)] + [(1, None), (999, 1)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([("q", texts[8]), (None, None), ("e", "")], "item_id string, text string")
    path = tempfile.mkdtemp(prefix="accesslens-corpus-")
    for name, table in (("documents", docs.withColumns({c: F.lit("x") for c in CLASHING})), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{path}/{name}.parquet")
        table.where("false").write.parquet(f"{path}/empty/{name}.parquet")
    return path


def test_stages_remove_what_they_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def ids(stage):
        kept = stages[stage](spark, docs, folder)
        assert kept.columns == docs.columns
        return sorted(r["doc_id"] for r in kept.select("doc_id").collect())

    assert ids("quality") == sorted([*range(40), 5, 5, 60, 61, 62, 65])
    assert ids("near_duplicates") == [i for i in range(65) if i not in (60, 61, 64)] + [65] * _apart(docs, 7, 65)
    assert ids("decontamination") == sorted([*(i for i in range(66) if i != 8), 5, 5])


def _apart(docs, a, b):
    """Whether the fingerprints of two documents are too far apart to link."""
    texts = {r["doc_id"]: r["text"] for r in docs.where(F.col("doc_id").isin(a, b)).collect()}
    x, y = (simhash.text_fingerprint(texts[i], 4) % (1 << 64) for i in (a, b))
    return (x ^ y).bit_count() > 4


def test_whole_run(spark, folder):
    shards = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", *CLASHING, "shard", "slot"} == set(shards.columns) - {"lang", "source", "n_chars"}
    rows = shards.select("doc_id", "shard", "slot").collect()
    assert {r["doc_id"] for r in rows} <= {*range(40), 62, 65} - {8}
    sizes = [sum(r["shard"] == s for r in rows) for s in range(24)]
    assert max(sizes) - min(sizes) <= 1
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows)
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0


def test_rows_that_share_an_id_but_not_the_text_are_not_lost(spark):
    r = random.Random(9)
    a, b = _prose(r), _prose(r)
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (None, a), (3, b)], "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, a), (2, b), (None, a)], key=str)
    assert sharding.shard_documents(docs.withColumn("source", F.lit(None)), 2).count() == 5


@pytest.mark.parametrize("job", [jobs.benchmark_contamination, jobs.near_duplicate_texts, jobs.sharded_corpus, jobs.personal_data_spans,
                                 jobs.document_quality, jobs.source_mixture, jobs.repeated_passages, jobs.language_model_scores])
def test_jobs_give_every_row_a_result(spark, folder, job):
    ids = [r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()]
    assert sorted(r["doc_id"] for r in job(spark, folder).collect()) == sorted(ids)
    assert job(spark, f"{folder}/empty").count() == 0


def test_repeated_and_missing_vectors_and_pages(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (None, [1.0], 0)],
                                    "vec_id long, embedding array<float>, vector int")
    assert list(map(tuple, lattice.near_duplicate_vectors(vectors).collect())) == [(1, 1, 1)] * 2
    assert lattice.near_duplicate_vectors(vectors.where("false")).count() == 0
    pages = spark.createDataFrame([(1, "http://a.org/x", None, 0), (1, "http://a.org/x", None, 0), (None, None, None, 0)],
                                  "page_id long, url string, html string, page int")
    got = urls.judge_urls(pages, ["org/"], ["a.org/x"])
    assert sorted((r["page_id"] or 0, r["verdict"]) for r in got.collect()) == [(0, "allow"), (1, "block"), (1, "block")]
    assert urls.judge_urls(pages.where("false"), ["org/"], ["a.org/x"]).count() == 0
