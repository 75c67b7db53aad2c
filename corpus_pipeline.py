"""Turn raw documents into training shards, one stage after another.

A stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run``
writes each result as Parquet under the session's checkpoint folder and reads
it back as the next stage's documents. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import decontaminate, mixing, quality, sharding, simhash
from accesslens.llm.jobs import GOOD_QUALITY, SHARDS
from accesslens.llm.words import count_words
from accesslens.sources.materialize import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that the line model finds bad; it learns from the labelled documents among ``docs``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(quality.quality_score(F.col("text"), model) >= GOOD_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicate texts."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up a twentieth of the words or more."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source to its target weight; documents of a wanted source may appear up to three times."""
    return mixing.take_mix(docs, count_words(F.col("text")))


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document a shard and a slot; each shard has the mixture of the whole."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shards of ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
