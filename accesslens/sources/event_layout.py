"""How a written event log lies in storage, and the filters that let a query open few of its folders.

Folders are split by the month of the stored date, by the month of the
timestamp (the same month, unless a row contradicts itself) and by group of
accounts. The number of groups follows from the numbers of events and of
accounts, so folders keep a useful size and the accounts of one group can be
broadcast. Within a folder, files hold ranges of accounts in order of
time, so row-group statistics skip most of what a query for one account has
left; a very busy account spreads over several files.

Each filter below names the folders and the exact rows at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.schemas import ENRICHED_LOGS, LOG_COLUMNS

LAYOUT = T.StructType([
    T.StructField("date_month", T.DateType()),
    T.StructField("time_month", T.DateType()),
    T.StructField("account_group", T.IntegerType()),
])
_ORDER = [*LAYOUT.fieldNames(), "employee_id", "timestamp", "log_id"]
EVENTS_PER_GROUP = 100_000_000
# More groups than this would make more folders than a listing should return.
_MOST_GROUPS = 512
# Looking for copies and sorting take about 1 KB an event.
EVENTS_PER_TASK = 250_000


def account_groups(events: int, accounts: int = 0, accounts_per_group: int = 1_000_000) -> int:
    """Into how many groups the accounts of a log with this many events are divided."""
    return min(max(events // EVENTS_PER_GROUP, accounts // accounts_per_group) + 1, _MOST_GROUPS)


def group_of(employee_id: Column, groups: int) -> Column:
    """The group of an account in a log laid out in ``groups`` groups."""
    return F.pmod(F.xxhash64(employee_id), F.lit(groups)).cast("int")


def lay_out(events: DataFrame, groups: int) -> DataFrame:
    """``events`` with the layout columns, in ranges ready to be written partitioned by these."""
    return _in_ranges(events, groups).sortWithinPartitions(*_ORDER)


def lay_out_distinct(events: DataFrame, accounts_per_group: int = 1_000_000) -> tuple[DataFrame, int]:
    """The distinct rows of ``events``, laid out as by :func:`lay_out`, and their number of account groups.

    Copies of a row fall into the same range, so this takes no shuffle of its
    own. The number of ranges follows the number of rows, which bounds the
    memory of a task.
    """
    rows, accounts = events.agg(F.count(F.lit(1)), F.approx_count_distinct("employee_id")).first()
    groups = account_groups(rows, accounts, accounts_per_group)
    return _in_ranges(events, groups, rows // EVENTS_PER_TASK + 1).dropDuplicates().sortWithinPartitions(*_ORDER), groups


def _in_ranges(events: DataFrame, groups: int, *ranges: int) -> DataFrame:
    return (events.withColumn("date_month", F.trunc("date", "month"))
            .withColumn("time_month", F.trunc(F.to_date("timestamp"), "month"))
            .withColumn("account_group", group_of(F.col("employee_id"), groups))
            .repartitionByRange(*ranges, *_ORDER))


def write_log(laid_out: DataFrame, folder: str) -> DataFrame:
    """Write scored events in their layout to a new folder and read them back."""
    laid_out.write.partitionBy(*LAYOUT.fieldNames()).parquet(folder)
    return read_log(laid_out.sparkSession, folder)


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The scored events under ``folder`` with their layout columns."""
    stored = [ENRICHED_LOGS[c] for c in (*LOG_COLUMNS, "rule_score")]
    return spark.read.schema(T.StructType(stored + LAYOUT.fields)).parquet(folder)


def in_time_range(start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """Events with start <= timestamp < end; None leaves a side open."""
    keep = F.lit(True)
    if start is not None:
        keep &= (F.col("time_month") >= F.lit(start.date().replace(day=1))) & (F.col("timestamp") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        keep &= (F.col("time_month") <= F.lit(end.date().replace(day=1))) & (F.col("timestamp") < F.lit(end).cast("timestamp_ntz"))
    return keep


def stored_since(first: dt.date) -> Column:
    """Events whose stored date is ``first`` or later."""
    return (F.col("date_month") >= F.lit(first.replace(day=1))) & (F.col("date") >= F.lit(first))


def of_account(employee_id: str, groups: int) -> Column:
    """Events of one account in a log laid out in ``groups`` groups."""
    return (F.col("account_group") == group_of(F.lit(employee_id), groups)) & (F.col("employee_id") == F.lit(employee_id))
