"""Write the scoring run's output tables as one complete set, and load them back.

A run first marks the folder's manifest as in progress, then overwrites
each table, and finally records the run id and the row counts in the
manifest. Loading refuses a folder whose manifest is not complete, so a
stopped run is never read as a mix of old and new tables; rerunning
rewrites every table and completes the manifest. Row counts come from an
``Observation`` on each write, not from a second pass.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
import json
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens import schemas
from accesslens.schemas import CSV_OPTIONS

MANIFEST = "_manifest"


def _write_manifest(spark: SparkSession, folder: str, payload: dict) -> None:
    df = spark.createDataFrame([(json.dumps(payload, sort_keys=True),)], "value string")
    df.coalesce(1).write.mode("overwrite").text(os.path.join(folder, MANIFEST))


def read_manifest(spark: SparkSession, folder: str) -> dict | None:
    try:
        rows = spark.read.text(os.path.join(folder, MANIFEST)).collect()
    except Exception:
        return None
    return json.loads(rows[0][0]) if rows else None


def write_outputs(tables: dict[str, DataFrame | list[DataFrame]], folder: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite each table under ``folder/<name>`` and return ``(table_name, row_count)``.

    A table can come in several pieces. They are written one after another, so
    only one of them needs its broadcasts at a time.
    """
    if not tables:
        raise ValueError("no tables to write")
    pieces = {name: table if isinstance(table, list) else [table] for name, table in tables.items()}
    spark = next(iter(pieces.values()))[0].sparkSession
    run_id = uuid.uuid4().hex
    _write_manifest(spark, folder, {"run_id": run_id, "complete": False, "format": fmt})

    def write(item: tuple[str, list[DataFrame]]) -> tuple[str, int]:
        name, rows = item[0], 0
        for i, df in enumerate(item[1]):
            obs = Observation(f"rows_{name}_{i}_{run_id}")
            writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append" if i else "overwrite")
            if fmt == "csv":
                writer = writer.options(**CSV_OPTIONS)
            writer.format(fmt).save(os.path.join(folder, name))
            rows += int(obs.get["rows"])
        return name, rows

    # The tables are independent jobs over shared, already materialised
    # inputs; submitting them together keeps small ones from idling executors.
    with ThreadPoolExecutor(max_workers=len(pieces)) as pool:
        counts = dict(pool.map(write, pieces.items()))
    _write_manifest(spark, folder, {"run_id": run_id, "complete": True, "format": fmt,
                                    "row_counts": counts})
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def load_outputs(spark: SparkSession, folder: str, employees: DataFrame | None = None,
                 register: bool = True) -> dict[str, DataFrame]:
    """The written tables with their declared types, registered as temporary views.

    ``employees`` (the roster) joins the set as the ``employees`` view when given.
    """
    manifest = read_manifest(spark, folder)
    if not manifest or not manifest.get("complete"):
        raise RuntimeError(f"{folder} holds no complete set of outputs")
    fmt = manifest.get("format", "parquet")
    out: dict[str, DataFrame] = {}
    for name in manifest["row_counts"]:
        schema: T.StructType = schemas.OUTPUT_SCHEMAS[name]
        reader = spark.read.schema(schema).format(fmt)
        if fmt == "csv":
            reader = reader.options(**CSV_OPTIONS)
        out[name] = reader.load(os.path.join(folder, name)).select(*schema.fieldNames())
    if employees is not None:
        out["employees"] = employees
    if register:
        for name, df in out.items():
            df.createOrReplaceTempView(name)
    return out
