"""Helpers shared by the corpus operators: checkpoints, sized broadcasts, word splitting."""

from __future__ import annotations

import ctypes
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows of a side that may be broadcast; each row holds a few numbers.
BROADCAST_ROWS = 1_000_000

#: Bytes of a table that Spark hands to a Python worker at a time; both sides hold them, Spark twice while it gathers them.
BATCH_BYTES = 8 << 20

#: Bytes of text that a task splits into words at a time; a longer document goes alone.
SLICE_BYTES = 1 << 19


def shared_folder(spark: SparkSession) -> str:
    """The folder for files that outlive a task: ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder and a cluster
    a folder beside its warehouse.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if not folder:
        if context.master.startswith("local") and "cluster" not in context.master:
            folder = tempfile.mkdtemp(prefix="corpus-")
        else:
            folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where lost executors can't take it.

    While it is computed, Python workers get small batches, which bounds the memory of long texts.
    """
    spark, setting = df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch"
    shared_folder(spark)
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        return df.checkpoint()
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def small_or_shuffled(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (a few numbers a row, cheap to count) marked for broadcast if it has at most ``limit`` rows."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def set_aside(rows: DataFrame, needed: list[str], results: list[str]) -> tuple[DataFrame, list[Column]]:
    """``rows`` with all columns but the ``needed`` ones under names that clash with nothing, and the columns that undo it.

    A column named like one of the ``results`` gives way to it.
    """
    names = {name: name if name in needed else f"_own_{place}" for place, name in enumerate(rows.columns)}
    return rows.withColumnsRenamed(names), [F.col(names[name]).alias(name) for name in rows.columns if name not in results]


def release_memory() -> None:
    """Gives memory that Arrow and numpy have done with back to the system.

    Workers live on between tasks, and what they hold adds to their executor's memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim is not None:
        trim(0)


def tidy(function: Callable) -> Callable:
    """``function`` over batches, after which the worker keeps none of its memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()
    return run


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose ``column`` holds about ``most`` bytes, whole rows each; memory is released after each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
            release_memory()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and how many each text has; null has none."""
    lists = pc.ascii_split_whitespace(texts)
    words, owner = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(words), 0)
    words, owner = words.filter(filled), owner.filter(filled)
    return words, np.bincount(owner.to_numpy(zero_copy_only=False), minlength=len(texts)).astype(np.int64)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    distinct = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct[coded.indices.to_numpy(zero_copy_only=False)] if len(words) else np.zeros(0, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` (uint64) with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive items, by the run's first position."""
    total = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for offset in range(length):
        total = mixed(total + np.uint64(offset + 1)) + hashes[offset:offset + len(total)]
    return mixed(total)
