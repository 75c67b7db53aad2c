"""Runnable jobs over a data set folder; each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder holds ``documents``, ``embeddings``, ``pages``, ``benchmark`` and
``labels`` as ``<name>.parquet``. Every job reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import decontaminate, language_model, lattice, mixing, passages, personal, quality, sharding, simhash, urls
from accesslens.llm.words import count_words

SHARDS = 24
GOOD_QUALITY = 0.3
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _joined_hash(items) -> F.Column:
    return F.sha2(F.array_join(items, ","), 256)


def benchmark_contamination(spark, data_dir):
    """How many words of each document lie in 13-word passages of the benchmark."""
    found = decontaminate.find_contamination(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                             _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "contamination.*").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _joined_hash(F.col("items")).alias("items_sha256"), "contaminated")


def near_duplicate_texts(spark, data_dir):
    """Each document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.simhash_groups(_table(spark, data_dir, "documents"), shingle=4, radius=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def sharded_corpus(spark, data_dir):
    """The shard and slot of each document; every shard holds all sources in proportion."""
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return sharding.assign_shards(docs, SHARDS, carry=("size", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark, data_dir):
    """Quality score of each document by a model fitted on four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labelled = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out)
    model = quality.fit_quality(docs.join(labelled, "doc_id"))
    return (docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int")))


def source_mixture(spark, data_dir):
    """How many words of each document the mix takes so that sources meet their target weights."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    limits = mixing.mix_thresholds(docs, F.col("size"))
    return mixing.with_repeats(docs, limits).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def near_duplicate_embeddings(spark, data_dir):
    """Each embedding's near duplicates by cosine, and whether it is the one to keep of its group."""
    groups = lattice.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), cosine=0.9)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def personal_data_spans(spark, data_dir):
    """Emails, IP addresses, card and phone numbers of each document; counts and hash are of the plain ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", personal.personal_data(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", *map(number, personal.KINDS), F.sha2(listed(plain), 256).alias("base_sha256"),
                       listed(F.col("found")).alias("spans"))


def url_verdicts(spark, data_dir):
    """Whether each page's URL is allowed or blocked, by a rule or by its aliases."""
    return urls.judge_urls(_table(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def language_model_scores(spark, data_dir):
    """Log-probability of each document by a model of six sevenths of all documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = language_model.score_texts(docs, ~held_out)
    return scores.withColumn("held_out", ~F.col("trained")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def repeated_passages(spark, data_dir):
    """How much of each document repeats 100-byte passages from earlier in the corpus."""
    return passages.remove_repeats(_table(spark, data_dir, "documents"), length=100).drop("kept")
