"""Where jobs write, and how: versioned tables, CSV exports, checkpoints.

Output folders come from the session: ``spark.clicktrail.output.dir`` if
set, else a ``clicktrail`` folder in ``spark.sql.warehouse.dir``.  Streaming
checkpoints and lineage cuts go under ``spark.checkpoint.dir`` when the
cluster names one.

A *versioned table* is a folder holding one sub-folder per completed write
and a ``_commits`` folder of small marker files; the newest marker names the
live version.  A write goes to a new sub-folder and only then adds its
marker, so readers never see a half written table and a failed run leaves
the previous version readable.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_CONF = "spark.clicktrail.output.dir"


def _join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/"), *[p.strip("/") for p in rest]])


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "clicktrail")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in ``spark.checkpoint.dir`` (where that is unset,
    in a folder under :func:`output_root`), so later steps neither repeat its work
    nor depend on the executors that did it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir")
                                 or _join(output_root(df.sparkSession), "_checkpoints"))
    return df.checkpoint()


# ---------------------------------------------------------- file system

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small new text file atomically (temporary name, then rename)."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + "." + uuid.uuid4().hex + ".tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise RuntimeError(f"could not commit {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


# ------------------------------------------------------ versioned tables

def write_versioned(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                    version: str | None = None) -> str:
    """Writes ``df`` as a new version of the table in ``table_dir`` and makes it current.

    The data goes to ``v=<version>``; then a commit marker named by time and
    version is added under ``_commits``.  The newest marker names the live
    version, so nothing is overwritten or deleted.  Rows of a partitioned table
    are first gathered by partition, a large one in several tasks, so that each
    task writes few files.
    """
    spark = df.sparkSession
    version = version or uuid.uuid4().hex
    target = _join(table_dir, f"v={version}")
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    write_text(spark, _join(table_dir, "_commits", f"{time.time_ns():020d}-{version}"), version)
    return target


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    names = [n for n in list_names(spark, _join(table_dir, "_commits")) if not n.endswith(".tmp")]
    return names[-1].split("-", 1)[1] if names else None


def read_versioned(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads the current version of a versioned table."""
    v = current_version(spark, table_dir)
    if v is None:
        raise FileNotFoundError(f"no committed version in {table_dir}")
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(_join(table_dir, f"v={v}"))


# ------------------------------------------------------------ CSV export

LINE_END = "\r\n"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def csv_line(schema: T.StructType) -> Column:
    """One record as text: comma separated, NULL and empty text as an empty
    field, timestamps to the millisecond without zone, and text quoted (inner
    quotes doubled) only when it holds a comma, quote or line break."""
    fields = []
    for f in schema:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            text = F.date_format(c, TIME_FORMAT)
        elif isinstance(f.dataType, T.StringType):
            quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
            text = F.when(c.rlike('[,"\r\n]'), quoted).otherwise(c)
        else:
            text = c.cast("string")
        fields.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(",", *fields)


def export_csv_parts(df: DataFrame, folder: str, order: list) -> str:
    """Writes ``df`` in the given row order as CSV parts, and returns their folder ``folder/<run id>``.

    The rows are range-partitioned and sorted by many tasks, each of which
    writes its stretch of the order as text (:func:`csv_line`).  The file
    ``manifest.json``, written last, holds the column names and lists the parts
    in order, so a folder with a manifest is a complete export.
    """
    spark = df.sparkSession
    run = _join(folder, uuid.uuid4().hex)
    df.orderBy(*order).select(csv_line(df.schema).alias("line")).write.option("lineSep", LINE_END).text(f"{run}/parts")
    parts = [name for name in list_names(spark, f"{run}/parts") if name.startswith("part-")]
    parts.sort(key=lambda name: (int(name.split("-")[1]), name))
    write_text(spark, f"{run}/manifest.json", json.dumps({"columns": df.columns, "parts": parts}))
    return run


def _manifest(spark: SparkSession, run: str) -> dict:
    return json.loads(spark.read.text(f"{run}/manifest.json", wholetext=True).first()["value"])


def join_csv_parts(spark: SparkSession, run: str, file_name: str) -> str:
    """Joins the parts of an export behind a header line into the single file ``run/file_name``.

    For readers that need one file.  The bytes pass through a small buffer of
    this process, so the export is never held, but it is copied by one machine.
    """
    manifest = _manifest(spark, run)
    fs, target = _fs(spark, _join(run, file_name))
    jvm = spark.sparkContext._jvm
    unfinished = jvm.org.apache.hadoop.fs.Path(f"{_join(run, file_name)}.{uuid.uuid4().hex}.tmp")
    joined = fs.create(unfinished, False)
    joined.write(bytearray((",".join(manifest["columns"]) + LINE_END).encode("utf-8")))
    for part in manifest["parts"]:
        source = fs.open(jvm.org.apache.hadoop.fs.Path(f"{run}/parts/{part}"))
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, joined, 1 << 20, False)
        source.close()
    joined.close()
    if not fs.rename(unfinished, target):
        raise RuntimeError(f"could not move the CSV to {target}")
    return str(target.toString())


def read_csv_parts(spark: SparkSession, run: str) -> DataFrame:
    """The records of an export in their order, every field as text (NULL for an empty field).

    A part is read as a whole by one task, so text may hold line ends.
    """
    manifest = _manifest(spark, run)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in manifest["columns"]])
    rows = spark.read.schema(schema).csv([f"{run}/parts/{part}" for part in manifest["parts"]], lineSep=LINE_END,
                                         quote='"', escape='"', multiLine=True)
    name = F.col("_metadata.file_name")
    placed = rows.select("*", F.regexp_extract(name, "^part-([0-9]+)", 1).cast("long").alias("_part"),
                         name.alias("_file"), F.monotonically_increasing_id().alias("_row"))
    return placed.orderBy("_part", "_file", "_row").select(*manifest["columns"])
