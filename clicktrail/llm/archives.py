"""Converting legacy web archives (ARC) to WARC.

An ARC file opens with a ``filedesc`` record whose second line names the fields
of all later header lines; version 1 has five fields, version 2 ten.  Every
record declares its length, so payloads may hold anything.  The converter reads
records by those lengths and gives each what WARC asks for: a record id, an ISO
timestamp, a type and SHA-1 digests.  Of equal payloads the latest capture
stays a response; earlier ones become revisits of it without the payload.

Archives are read and written with Spark's text source, split at line feeds and
put together again, so they may lie in any store Spark reads and are never held
in memory whole.  They must be compressed with gzip: only then does a task get
a file from its first line on.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.common import small_or_shuffled

RECORDS = ("record_id string, record_type string, uri string, date string, ip string, content_type string, "
           "payload_digest string, payload_bytes long, refers_to string, refers_to_date string, truncated boolean, "
           "http binary, payload binary")

#: Fields of an ARC header line after the address, by version.
ARC_FIELDS = {
    1: ("IP-address", "Archive-date", "Content-type", "Archive-length"),
    2: ("IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename",
        "Archive-length"),
}

#: Rows of records handed to Spark together hold about so many bytes.
BATCH_BYTES = 8 << 20


class Lines:
    """Lines of one archive, from which a block of a declared length can be taken."""

    def __init__(self, lines: Iterator[bytes]):
        self.lines, self.waiting = lines, None

    def line(self) -> bytes | None:
        """The next line without its line feed; None at the end."""
        line, self.waiting = self.waiting, None
        return next(self.lines, None) if line is None else line

    def block(self, length: int) -> bytes:
        """The next ``length`` bytes, fewer if the archive ends before."""
        parts, have = [], 0
        while have < length:
            line = self.line()
            if line is None:
                break
            parts.append(line)
            have += len(line) + 1
        block = b"\n".join(parts)
        if have <= length:
            return block + b"\n" * (have - len(block)) if parts else block
        self.waiting = block[length:]
        return block[:length]


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response, blank line included, and its payload."""
    end = block.find(b"\r\n\r\n")
    return (block[:end + 4], block[end + 4:]) if end >= 0 else (block, b"")


def arc_records(lines: Lines) -> Iterator[tuple]:
    """Records of an ARC file in the columns of ``RECORDS``, as WARC describes them."""
    version = 1
    while (header := lines.line()) is not None:
        if not header.strip():
            continue
        fields = header.rsplit(b" ", len(ARC_FIELDS[version]))
        if header.startswith(b"filedesc:"):
            fields = header.rsplit(b" ", len(ARC_FIELDS[1]))
        length = int(fields[-1])
        block = lines.block(length)
        uri, ip, stamp, kind = (field.decode("utf-8", "replace") for field in fields[:4])
        date = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z"
        http, payload, record_type = b"", block, "resource"
        if uri.startswith("filedesc:"):
            version, record_type = int(block.split(b" ", 1)[0]), "warcinfo"
            kind, payload = "application/warc-fields", b"format: WARC File Format 1.1\r\nconverted-from: ARC/%d\r\n" % version
        elif block.startswith(b"HTTP/"):
            (http, payload), record_type, kind = _http_parts(block), "response", "application/http; msgtype=response"
        digest = sha1(payload)
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{uri} {date} {digest}")
        yield (f"<urn:uuid:{name}>", record_type, uri, date, ip, kind, digest, len(payload), None, None,
               len(block) < length, http, payload)


def warc_records(lines: Lines) -> Iterator[tuple]:
    """Records of a WARC file in the columns of ``RECORDS``."""
    while (line := lines.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        header: dict[str, str] = {}
        while (line := lines.line()) is not None and line.strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.strip().lower()] = value.strip()
        length = int(header.get("content-length", 0))
        block = lines.block(length)
        http, payload = _http_parts(block) if header.get("content-type", "").startswith("application/http") else (b"", block)
        size = len(payload)
        if header["warc-type"] == "revisit":
            size = next((int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")), None)
        yield (header["warc-record-id"], header["warc-type"], header.get("warc-target-uri"), header.get("warc-date"),
               header.get("warc-ip-address"), header.get("content-type"), header.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               size, header.get("warc-refers-to"), header.get("warc-refers-to-date"),
               "warc-truncated" in header or len(block) < length, http, payload)


def _reader(records: Callable[[Lines], Iterator[tuple]], columns: list[str]):
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[bytes]]:
        """The lines of each file that the task reads, one file after the other."""
        rows = ((path, line) for batch in batches for path, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        row = next(rows, None)

        def same(path: str) -> Iterator[bytes]:
            nonlocal row
            while row is not None and row[0] == path:
                yield row[1]
                row = next(rows, None)

        while row is not None:
            yield same(row[0])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        picked, held = [], 0
        places = [names.index(name) for name in columns]

        def batch() -> pa.RecordBatch:
            kinds = {"payload_bytes": pa.int64(), "truncated": pa.bool_(), "http": pa.binary(), "payload": pa.binary()}
            return pa.RecordBatch.from_arrays([pa.array(list(values), kinds.get(name, pa.string())) for name, values in zip(columns, zip(*picked))], names=columns)

        for lines in files(batches):
            for record in records(Lines(lines)):
                picked.append(tuple(record[place] for place in places))
                held += 500 + len(record[-1])
                if held >= BATCH_BYTES:
                    yield batch()
                    picked, held = [], 0
        if picked:
            yield batch()
    return read


def _read(spark: SparkSession, path: str, records, columns: list[str] | None) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path)
    schema = [field for field in RECORDS.split(", ") if columns is None or field.split()[0] in columns]
    return lines.select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("line")).mapInArrow(
        _reader(records, [field.split()[0] for field in schema]), ", ".join(schema))


def read_arc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records of gzipped ARC files of either version, described as WARC does; see ``RECORDS`` for the columns."""
    return _read(spark, path, arc_records, columns)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records of gzipped WARC files.  A revisit's ``payload_bytes`` are those its HTTP head declares."""
    return _read(spark, path, warc_records, columns)


def with_revisits(records: DataFrame, keys: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``records`` in which only the latest capture of equal payloads keeps them.

    ``keys`` holds the same records without payloads.  Captures of one second
    are ordered by record id.  Payloads under ``least_bytes`` stay as they are.
    """
    latest = F.max(F.struct("date", "record_id", "uri")).alias("kept")
    shared = (keys.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes))
              .groupBy("payload_digest").agg(latest, F.count("*").alias("captures")).where("captures > 1")
              .select("payload_digest", "kept"))
    joined = records.join(small_or_shuffled(shared, 200_000), "payload_digest", "left")
    again = (F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes) & (F.col("kept.record_id") != F.col("record_id"))
    return joined.withColumns({
        "record_type": F.when(again, "revisit").otherwise(F.col("record_type")),
        "refers_to": F.when(again, F.col("kept.record_id")), "refers_to_date": F.when(again, F.col("kept.date")),
        "payload": F.when(~F.coalesce(again, F.lit(False)), F.col("payload"))}).drop("kept")


def write_warc(records: DataFrame, path: str) -> None:
    """``records`` (the columns of ``RECORDS``) as gzipped WARC 1.1 files in the new folder ``path``."""
    def field(name: str, value: str) -> F.Column:
        return F.when(F.col(value).isNotNull(), F.concat(F.lit(name + ": "), F.col(value), F.lit("\r\n"))).otherwise("")

    revisit = F.when(F.col("record_type") == "revisit", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
    size = F.octet_length("http") + F.coalesce(F.octet_length("payload"), F.lit(0))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", "record_type"), field("WARC-Record-ID", "record_id"), field("WARC-Date", "date"),
        field("WARC-Target-URI", "uri"), field("WARC-IP-Address", "ip"), field("Content-Type", "content_type"),
        F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest"), F.lit("\r\n"),
        field("WARC-Refers-To", "refers_to"), field("WARC-Refers-To-Date", "refers_to_date"), F.coalesce(revisit, F.lit("")),
        F.when(F.col("truncated"), "WARC-Truncated: unspecified\r\n").otherwise(""),
        F.lit("Content-Length: "), size.cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(F.col("http"), F.coalesce("payload", F.lit(b"")))
    record = F.concat(head.cast("binary"), block, F.lit(b"\r\n\r")).cast("string")  # the writer adds the last line feed
    records.select(record.alias("value")).write.options(
        compression="gzip", lineSep="\n", **{"zlib.compress.level": "BEST_SPEED"}).text(path)


def arc_to_warc(spark: SparkSession, arc: str, warc: str, least_bytes: int = 0) -> None:
    """Converts the ARC files at ``arc`` to WARC files in the new folder ``warc``."""
    keys = read_arc(spark, arc, ["record_id", "record_type", "uri", "date", "payload_digest", "payload_bytes"])
    write_warc(with_revisits(read_arc(spark, arc), keys, least_bytes), warc)
