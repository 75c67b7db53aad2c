"""Typed reads of the roster, the access log and the two lookups.

Every reader applies its declared schema, so a Parquet file whose physical
types differ fails or casts predictably, and a CSV is never sampled for
inference. Paths may be files or folders; Parquet and CSV are supported.
"""

from __future__ import annotations

from dataclasses import dataclass
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from accesslens import schemas
from accesslens.schemas import CSV_OPTIONS


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None) -> DataFrame:
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(path)
    return reader.format(fmt).load(path)


def read_employees(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The roster with its declared types, values as stored (repeats included)."""
    return _read(spark, path, schemas.EMPLOYEES, fmt)


def read_access_logs(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The access log with its declared types, rows as delivered."""
    return _read(spark, path, schemas.ACCESS_LOGS, fmt)


def read_resource_types(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return _read(spark, path, schemas.RESOURCE_TYPES, fmt)


def read_access_policy(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return _read(spark, path, schemas.ACCESS_POLICY, fmt)


def roster(employees: DataFrame) -> DataFrame:
    """One row per employee_id. Repeated roster rows are identical copies,
    so keeping any one of them is exact."""
    return employees.dropDuplicates(["employee_id"])


def distinct_events(logs: DataFrame) -> DataFrame:
    """One row per distinct log row.

    Re-delivered rows repeat every column and count once; a corrected
    re-send shares the log_id but differs elsewhere, so it stays a separate
    event. The shuffle is hashed on the event's id and time, so a busy account
    does not concentrate in one task. It comes first, since few rows repeat: to
    look for copies within each input split would only hold the split in memory.
    """
    return logs.repartition("log_id", "timestamp").dropDuplicates()


@dataclass(frozen=True)
class AccessTables:
    """The four input tables of one data set, read with their schemas."""

    employees: DataFrame
    access_logs: DataFrame
    resource_types: DataFrame
    access_policy: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "AccessTables":
        """Read ``<folder>/<table>.<fmt>`` for each of the four tables."""
        def path(name: str) -> str:
            return os.path.join(folder, f"{name}.{fmt}")
        return cls(
            employees=read_employees(spark, path("employees"), fmt),
            access_logs=read_access_logs(spark, path("access_logs"), fmt),
            resource_types=read_resource_types(spark, path("resource_types"), fmt),
            access_policy=read_access_policy(spark, path("access_policy"), fmt),
        )

    def roster(self) -> DataFrame:
        return roster(self.employees)

    def events(self) -> DataFrame:
        return distinct_events(self.access_logs)
