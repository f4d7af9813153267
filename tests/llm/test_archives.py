import gzip
import hashlib

import pytest

from clicktrail.llm import archives

V1 = b"URL IP-address Archive-date Content-type Archive-length\n"
V2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
#: Payloads made up for the test: line feeds at the ends, record separators, bytes that are no text.
PAYLOADS = [b"", b"\n", b"one\ntwo\n\n", b"\r\n\r\nWARC/1.1\r\n\r\n", bytes(range(256)) * 3, b"same", b"same", b"x" * 100_000, b"same"]


def arc(version, numbers):
    head = b"%d 0 test\n" % version + (V1 if version == 1 else V2)
    parts = [b"filedesc://test.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(head) + head]
    for number in numbers:
        block = b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\n\r\n" % len(PAYLOADS[number]) + PAYLOADS[number]
        more = b"" if version == 1 else b"200 abc - 0 test.arc "
        parts.append(b"http://a.example/%d with space 1.2.3.4 200102030405%02d text/html %s%d\n" % (number, number, more, len(block)) + block)
    parts.append(b"dns:a.example 1.2.3.4 20010203040506 text/dns %s%d\n" % (b"" if version == 1 else b"200 abc - 0 test.arc ", 5) + b"a\nb\nc")
    return b"\n".join(parts) + b"\n"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc.gz").write_bytes(gzip.compress(arc(1, range(5))))
    (tmp_path / "arc/two.arc.gz").write_bytes(gzip.compress(arc(2, range(5, 9))))
    return str(tmp_path)


def test_conversion_keeps_every_payload(spark, folder):
    archives.arc_to_warc(spark, f"{folder}/arc", f"{folder}/warc")
    rows = {row["uri"]: row for row in archives.read_warc(spark, f"{folder}/warc").collect()}
    assert len(rows) == len(PAYLOADS) + 2
    latest = rows["http://a.example/8 with space"]
    for number, payload in enumerate(PAYLOADS):
        row = rows[f"http://a.example/{number} with space"]
        again = number in (5, 6)
        assert row["record_type"] == ("revisit" if again else "response") and row["date"] == f"2001-02-03T04:05:{number:02d}Z"
        assert row["payload_digest"] == archives.sha1(payload) and row["payload_bytes"] == len(payload)
        assert bytes(row["payload"]) == (b"" if again else payload) and row["refers_to"] == (latest["record_id"] if again else None)
    assert rows["dns:a.example"]["record_type"] == "resource" and bytes(rows["dns:a.example"]["payload"]) == b"a\nb\nc"
    assert not any(row["truncated"] for row in rows.values())
    assert len(hashlib.sha1(b"").digest()) * 8 // 5 == len(latest["payload_digest"])


def test_small_payloads_may_stay_responses(spark, folder):
    archives.arc_to_warc(spark, f"{folder}/arc", f"{folder}/warc", least_bytes=5)
    assert archives.read_warc(spark, f"{folder}/warc", ["record_type"]).where("record_type = 'revisit'").count() == 0


def test_archives_cut_short_are_marked(spark, tmp_path):
    (tmp_path / "cut.arc.gz").write_bytes(gzip.compress(arc(1, [7])[:5000]))
    rows = archives.read_arc(spark, str(tmp_path / "cut.arc.gz")).collect()
    assert [row["truncated"] for row in rows] == [False, True]
