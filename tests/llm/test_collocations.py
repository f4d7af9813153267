import re
from collections import Counter

import numpy as np
import pytest

from clicktrail.llm import word_trie
from clicktrail.llm.collocations import collocations


def by_counting_all(docs, least, share, top):
    """The same report from every phrase of every text."""
    counts, totals = {}, Counter()
    for text, lang in docs:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    result = []
    for lang, own in counts.items():
        frequent = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= least}
        rows = []
        for phrase, a in frequent.items():
            if len(phrase) == 2 and any(len(other) == 3 and phrase in (other[:2], other[1:]) and 100 * b >= share * a for other, b in frequent.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, rank + 1, phrase.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(result)


@pytest.mark.parametrize("least, share, top, sizes", [(10, 50, 2000, {}), (3, 80, 25, {"TRIE_PHRASES": 40, "CHUNK": 16, "HELD": 50, "SLICE": 2000})])
def test_matches_counting_every_phrase(spark, prose, odd_texts, monkeypatch, least, share, top, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(f"clicktrail.llm.collocations.{name}", size)
    common = [prose.word() for _ in range(25)]
    texts = [" ".join(prose.draw.choice(common) + prose.draw.choice(["", "", "", ",", "\n", "\t", " ."]) for _ in range(prose.draw.randrange(60)))
             for _ in range(300)]
    docs = [(text, prose.draw.choice(["en", "fr", None])) for text in [*odd_texts.values(), *texts]]
    docs += [("New York City is big; New York City", "und")] * 12 + [("a a a a", "en"), ("x\x0by z", "en"), ("end", "en"), ("begin", "en")] * 11
    table = spark.createDataFrame([(*doc, 1, "x") for doc in docs], "text string, lang string, n long, word string").repartition(5)
    found = sorted(tuple(row) for row in collocations(table, least, share, top).collect())
    assert found == by_counting_all(docs, least, share, top)


def test_nothing_to_find(spark):
    empty = spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")
    assert collocations(empty).count() == 0
    assert collocations(empty.limit(0)).count() == 0


def test_trie_counts_what_it_holds():
    draw = np.random.default_rng(1)
    words = np.unique(draw.integers(1, 1 << 63, 3000, dtype=np.uint64))
    phrases = np.unique(words[draw.integers(0, len(words), (20_000, 3)) % draw.choice([3, 50, len(words)], (20_000, 1))], axis=0)
    phrases[::3, 2] = 0
    phrases = np.unique(phrases, axis=0)
    trie = word_trie.build(phrases)
    text = np.concatenate([phrases.ravel()[phrases.ravel() > 0], draw.integers(1, 1 << 63, 50, dtype=np.uint64)])
    joined = draw.random(len(text)) < 0.9
    expected = Counter()
    for i in range(len(text) - 1):
        if joined[i]:
            expected[(text[i], text[i + 1], 0)] += 1
            if i + 2 < len(text) and joined[i + 1]:
                expected[tuple(text[i:i + 3])] += 1
    assert word_trie.count(trie, text, joined, 3).tolist() == [expected[tuple(phrase)] for phrase in phrases]
