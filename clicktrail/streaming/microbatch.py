"""Building blocks of the streaming jobs.

Streams are read with Structured Streaming's file source and processed with
``foreachBatch``.  Each micro-batch merges its rows into state kept as
tables, which makes every job

* restartable: the query checkpoint records which input was consumed, and
  each state table records the id of the last batch merged into it, so a
  batch replayed after a stop is skipped where it was already applied;
* exact for late and repeated rows: merges are keyed (sum or max per key,
  or set insertion), so arrival order and redelivery do not change results;
* free of growing lineage: every batch reads the committed state from
  files and writes a new version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.sources import outputs


def read_stream(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """A file stream over a Parquet table; ``location`` is a folder or one file."""
    fs, p = outputs._fs(spark, location)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return (spark.readStream.schema(schema).option("pathGlobFilter", p.getName())
                .parquet(str(p.getParent().toString())))
    return spark.readStream.schema(schema).parquet(location)


# ------------------------------------------------------------ keyed state

def _batch_of(version: str | None) -> int:
    return -1 if version is None else int(version.split("_", 1)[0])


def last_batch(spark: SparkSession, state_dir: str) -> int:
    """Id of the last batch merged into a state table (-1 when none)."""
    return _batch_of(outputs.current_version(spark, state_dir))


def merge_state(spark: SparkSession, state_dir: str, batch_id: int,
                build: Callable[[DataFrame | None], DataFrame], schema: T.StructType | None = None) -> None:
    """Writes ``build(previous state)`` as the state after ``batch_id``, once.

    A batch already merged (after a restart) is skipped.
    """
    if last_batch(spark, state_dir) >= batch_id:
        return
    prev = (outputs.read_versioned(spark, state_dir)
            if outputs.current_version(spark, state_dir) is not None else None)
    outputs.write_versioned(build(prev), state_dir, version=f"{batch_id:012d}_{uuid.uuid4().hex}")


def read_state(spark: SparkSession, state_dir: str, empty: DataFrame) -> DataFrame:
    """The committed state, or ``empty`` (a DataFrame with its schema) before the first batch."""
    if outputs.current_version(spark, state_dir) is None:
        return empty
    return outputs.read_versioned(spark, state_dir)


# ------------------------------------------------------ append-only sets
#
# A set is a folder with one ``batch=<id>`` folder per batch, whose rows may be
# split into parts by a column.  A filter on that column prunes the parts read.

STATE_PARTS = 32


def part_of(column: str) -> Column:
    """The part, from 0 to ``STATE_PARTS`` - 1, in which state keeps rows with this key."""
    return F.pmod(F.xxhash64(column), F.lit(STATE_PARTS)).cast("int")


def values_of(column: str, *rows: DataFrame) -> list:
    """The distinct values of a column that splits state: its part numbers or calendar days."""
    found = reduce(DataFrame.union, [df.select(column) for df in rows]).distinct()
    return [row[0] for row in found.collect()]


def append_batch(spark: SparkSession, set_dir: str, batch_id: int, rows: DataFrame, split_by: str | None = None) -> None:
    """Adds ``rows`` to an append-only table as ``batch=<id>``, once per batch."""
    if any(done == batch_id for done, _ in _complete_batches(spark, set_dir)):
        return
    target = f"{set_dir}/batch={batch_id:012d}"
    if outputs.exists(spark, target):
        target = f"{target}-{uuid.uuid4().hex}"
    if split_by:
        rows.hint("rebalance", split_by).write.mode("errorifexists").partitionBy(split_by).parquet(target)
    else:
        rows.write.mode("errorifexists").parquet(target)


def _complete_batches(spark: SparkSession, set_dir: str) -> list[tuple[int, str]]:
    out = []
    for n in outputs.list_names(spark, set_dir):
        if n.startswith("batch=") and outputs.exists(spark, f"{set_dir}/{n}/_SUCCESS"):
            out.append((int(n[len("batch="):].split("-", 1)[0]), f"{set_dir}/{n}"))
    return out


def last_appended(spark: SparkSession, set_dir: str) -> int:
    """Id of the last batch added to an append-only table (-1 when none)."""
    return max((b for b, _ in _complete_batches(spark, set_dir)), default=-1)


def _read_folders(spark: SparkSession, set_dir: str, folders: list[str], empty: DataFrame) -> DataFrame:
    if not folders:
        return empty
    return spark.read.schema(empty.schema).option("basePath", set_dir).parquet(*folders).select(*empty.columns)


def read_appended(spark: SparkSession, set_dir: str, empty: DataFrame, before: int | None = None) -> DataFrame:
    """All completely written batches of an append-only table (those with an
    id below ``before`` when given)."""
    done = [p for b, p in _complete_batches(spark, set_dir) if before is None or b < before]
    return _read_folders(spark, set_dir, done, empty)


def read_batch(spark: SparkSession, set_dir: str, batch_id: int, empty: DataFrame) -> DataFrame:
    """The rows one batch added to an append-only table (the first complete write of it)."""
    done = [p for b, p in _complete_batches(spark, set_dir) if b == batch_id]
    return _read_folders(spark, set_dir, done[:1], empty)


def read_latest_parts(spark: SparkSession, set_dir: str, empty: DataFrame, before: int | None = None) -> DataFrame:
    """Each part as the last batch that wrote it left it, for tables whose batches write the parts they change anew."""
    latest = {}
    for batch_id, folder in _complete_batches(spark, set_dir):
        if before is None or batch_id < before:
            latest |= {name: f"{folder}/{name}" for name in outputs.list_names(spark, folder) if "=" in name}
    return _read_folders(spark, set_dir, list(latest.values()), empty)


def run_available(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Processes everything the stream has now, batch by batch, then stops."""
    q = (stream.writeStream.foreachBatch(on_batch)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
