"""Queries over a whole table of documents against plain Python, on small tables with missing, empty and repeated texts."""

import re
import zlib
from collections import defaultdict

import pytest

from clicktrail.llm import queries

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def texts(prose):
    """Texts by document; every seventh is a copy of one passage, and one holds a tenth of all words."""
    shared = prose.text(50)
    own = [shared if n % 7 == 0 else prose.text(20 + n % 60) for n in range(600)]
    return dict(enumerate([None, "", " \t\r\n ", "two\x0bwords", "naïve ça", prose.text(3000), *own]))


def stored(spark, tmp_path, rows) -> str:
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def shared_out(sizes: dict, weights: dict, total: float) -> dict:
    """``total`` by weight, where what exceeds twice a source's size is dealt again to the others."""
    targets, left = {}, dict(weights)
    while left:
        rest = total - sum(targets.values())
        shares = {name: rest * weight / sum(left.values()) for name, weight in left.items()}
        over = [name for name in left if shares[name] > 2 * sizes[name]]
        if not over:
            return targets | shares
        for name in over:
            targets[name] = 2 * sizes[name]
            del left[name]
    return targets


def test_mix_of_all_sources(spark, tmp_path, texts):
    names = ["web", "Books", "écrits", None, "code"]
    # "Books" holds few words, so that it can't use its share of the mix.
    source = {doc: "Books" if doc % 40 == 0 else names[(0, 2, 3, 4)[doc % 4]] for doc in texts}
    folder = stored(spark, tmp_path, [(doc, text, None, source[doc], 0) for doc, text in texts.items()])
    found = {row["doc_id"]: row for row in queries.mixed_sources(spark, folder).collect()}
    size = {doc: len(re.findall("[^\x20\x09-\x0d]+", text or "")) for doc, text in texts.items()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for doc, words in size.items():
        sizes[source[doc]] += words
        taken[source[doc]] += found[doc]["taken"]
    ordered = ["Books", "code", "web", "écrits", None]
    targets = shared_out(sizes, dict(zip(ordered, [3, 1, 2, 3, 1])), 1.5 * sum(sizes.values()))
    assert targets["Books"] == 2 * sizes["Books"] and found.keys() == texts.keys()
    for doc, row in found.items():
        assert (row["size"], row["source_size"]) == (size[doc], sizes[source[doc]]) and 0 <= row["taken"] <= 2 * size[doc]
        assert row["target"] == pytest.approx(targets[source[doc]])
    for name, target in targets.items():
        assert abs(taken[name] - target) <= 100
    assert {row["doc_id"]: row["taken"] for row in queries.mixed_sources(spark, folder).collect()} == {doc: row["taken"] for doc, row in found.items()}


def test_shards_of_all_documents(spark, tmp_path, texts):
    folder = stored(spark, tmp_path, [(doc, text, None, None, 0) for doc, text in texts.items()])
    found = {row["doc_id"]: row for row in queries.sharded_documents(spark, folder).collect()}
    slots, copies = defaultdict(list), defaultdict(list)
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        row, own = found[doc], (text or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(own) + 8, zlib.crc32(own), "rows", None)
        slots[row["shard"]].append(row["slot"])
        copies[own].append(row["shard"])
    assert slots.keys() == set(range(24)) and {len(own) for own in slots.values()} <= {len(texts) // 24, len(texts) // 24 + 1}
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    # 86 copies of one text don't fit a shard of 25 rows, but should lie in few.
    assert len(set(max(copies.values(), key=len))) <= 12


def test_empty_table(spark, tmp_path):
    folder = stored(spark, tmp_path, [])
    assert queries.sharded_documents(spark, folder).count() == 0 and queries.mixed_sources(spark, folder).count() == 0
