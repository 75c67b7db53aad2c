"""Cut a plan's lineage by writing it as a Parquet table in the shared checkpoint folder.

Compared with ``DataFrame.checkpoint``, a Parquet table is compressed and
columnar, about a third of the size for the access log, and later reads
prune columns and push filters into it. The table lives under
``<spark.checkpoint.dir>/accesslens/materialized/<label>-<id>`` and, like
checkpoint files, survives lost executors.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return base


def new_table(spark: SparkSession, label: str) -> str:
    """Path of a table that does not exist yet."""
    return os.path.join(checkpoint_folder(spark), "accesslens", "materialized", f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet and read back with the same columns."""
    spark = df.sparkSession
    path = new_table(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
