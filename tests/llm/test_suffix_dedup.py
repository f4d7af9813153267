from collections import Counter

import pytest

from clicktrail.llm import suffix_dedup


def by_listing_all(texts, span):
    """What stays of each text, from a list of all strings of ``span`` bytes."""
    data = {key: (text or "").encode() for key, text in texts.items()}
    seen = Counter(text[i:i + span] for text in data.values() for i in range(len(text) - span + 1))
    kept = {}
    for key, text in data.items():
        covered = bytearray(len(text))
        for i in range(len(text) - span + 1):
            if seen[text[i:i + span]] > 1:
                covered[i:i + span] = b"\1" * span
        kept[key] = bytes(byte for byte, gone in zip(text, covered) if not gone)
    return kept


@pytest.mark.parametrize("span, block", [(200, 4096), (101, 2)])
def test_kept_bytes_match_a_full_list(spark, prose, odd_texts, span, block, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK", block)  # of 2: contents of one gram are sorted apart
    texts, passage = dict(odd_texts), prose.text(45)
    for _ in range(12):
        cut = prose.draw.randint(0, 40)
        texts[len(texts)] = prose.text(prose.draw.randint(0, 50)) + passage[cut:] + prose.text(prose.draw.randint(0, 50))
    docs = spark.createDataFrame([(key, text, 5) for key, text in texts.items()], "id long, text string, kept long").repartition(4)
    rows = suffix_dedup.without_repeats(docs, span, carry=["kept"]).collect()
    assert {row["id"]: bytes(row["kept"]) for row in rows} == by_listing_all(texts, span)
    assert all(row["carried"]["kept"] == 5 for row in rows)
    assert all(a["to"] < b["from"] for row in rows for a, b in zip(row["removed"], row["removed"][1:]))


def test_whole_characters_stay_valid(spark, prose):
    docs = spark.createDataFrame([(1, "à" + "é" * 300), (2, "ã" + "é" * 300), (3, None)], "id long, text string")
    rows = {row["id"]: bytes(row["kept"]).decode() for row in suffix_dedup.without_repeats(docs, whole_characters=True).collect()}
    assert rows == {1: "à", 2: "ã", 3: ""}


def test_no_rows_and_short_spans(spark):
    docs = spark.createDataFrame([], "id long, text string")
    assert suffix_dedup.without_repeats(docs).count() == 0
    with pytest.raises(ValueError):
        suffix_dedup.repeated_spans(docs, 50)
