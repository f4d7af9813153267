import itertools
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clicktrail.llm.packing import choose_cuts, packed


def test_cuts_are_the_cheapest():
    draw = np.random.default_rng(3)
    for _ in range(60):
        places = np.concatenate([[0], np.cumsum(draw.integers(1, 6, 9))])
        penalties, exact = draw.integers(0, 4, 10), frozenset([4, 8])

        def cost(cuts):
            sizes = np.diff(cuts)
            if sizes.max() > 10:
                return np.inf
            extra = sum(penalties[list(places).index(cut)] for cut in cuts[1:])
            return extra + sum(0 if size in exact else 10 - size for size in sizes)

        inner = places[1:-1].tolist()
        best = min(cost([0, *chosen, int(places[-1])]) for n in range(9) for chosen in itertools.combinations(inner, n))
        assert cost(choose_cuts(places, penalties, 10, exact)) == best


@pytest.mark.parametrize("length", [64, 2048])
def test_pieces_put_together_are_the_tokens(spark, odd_texts, length):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs = spark.createDataFrame([(text, key, 0) for key, text in odd_texts.items()], "text string, doc_id long, start long").coalesce(2)
    rows = packed(docs, definition, length).collect()
    tokenizer = Tokenizer.from_str(definition)
    for key, text in odd_texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((row for row in rows if row["doc_id"] == key), key=lambda row: row["start"])
        assert [row["start"] for row in pieces] == [0, *np.cumsum([row["length"] for row in pieces])[:-1]]
        assert all(row["ids_crc32"] == zlib.crc32(ids[row["start"]:row["start"] + row["length"]].tobytes()) for row in pieces)
        assert sum(row["length"] for row in pieces) == len(ids) == pieces[0]["doc_tokens"]
    for _, own in itertools.groupby(sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])), key=lambda row: row["sequence_id"]):
        own = list(own)
        assert [row["offset"] for row in own] == [0, *np.cumsum([row["length"] for row in own])[:-1]]
        assert sum(row["length"] for row in own) <= length
    assert packed(docs.limit(0), definition).count() == 0
