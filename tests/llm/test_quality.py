import re
from collections import Counter

import numpy as np

from clicktrail.llm.quality_classifier import quality_scores
from clicktrail.llm.quality_rules import fit_votes, judged, text_measures


def counted(text):
    """The measures of one text, counted plainly."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
    pairs = list(zip(words, words[1:]))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            sum(not any(map(str.isalpha, word)) for word in words), len(pairs) - len(set(pairs)))


def test_measures_match_plain_counts(spark, odd_texts, prose):
    line = prose.text(10)
    texts = {**odd_texts, 100: f"{line}\n{line}\n\n{line} #*$\n", 101: "a b " * 40}
    docs = spark.createDataFrame([(key, text, 1) for key, text in texts.items()], "doc_id long, text string, n_words long")
    found = {row[0]: tuple(row[1:]) for row in text_measures(docs).collect()}
    assert found == {key: counted(text) for key, text in texts.items()}
    rows = judged(text_measures(docs)).collect()
    assert len(rows) == len(texts) and all(0 <= row["quality"] <= 1 for row in rows)
    assert judged(text_measures(docs.limit(0))).count() == 0


def test_votes_recover_hidden_classes():
    draw = np.random.default_rng(1)
    good = draw.random(20_000) < 0.8
    chance = np.where(good[:, None], 0.005, np.array([0.6, 0.5, 0.7, 0.4]))
    votes = np.where(draw.random((20_000, 4)) < chance, -1, 1) * (draw.random((20_000, 4)) < 0.9)
    patterns, number, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    assert ((fit_votes(patterns, counts.astype(float))[number.ravel()] >= 0.5) == good).mean() > 0.95


def test_lone_votes_are_outvoted():
    """Of 1,000 texts each, two kinds of fault are seen by two rules; a fifth rule calls good texts poor now and then."""
    draw = np.random.default_rng(2)
    fault = draw.choice(3, 20_000, p=[0.8, 0.1, 0.1])
    chance = np.array([[0.002, 0.002, 0.002, 0.002, 0.05], [0.95, 0.6, 0.01, 0.01, 0.05], [0.01, 0.01, 0.9, 0.8, 0.05]])[fault]
    votes = np.where(draw.random((20_000, 5)) < chance, -1, 1)
    patterns, number, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    quality = fit_votes(patterns, counts.astype(float))
    kept, good = quality[number.ravel()] >= 0.5, fault == 0
    assert quality[(patterns == [1, 1, 1, 1, -1]).all(1)][0] > 0.9
    assert (kept == good).mean() > 0.98 > 0.97 > ((votes == 1).all(1) == good).mean()


def test_classifier_tells_held_out_texts_apart(spark, prose):
    rows = [(i, prose.text(60) if i % 3 else " ".join(prose.word() + prose.draw.choice(["***", "%%"]) for _ in range(60)), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([*[row[:2] for row in rows], (600, None), (601, ""), (602, " ")], "id long, text string")
    labels = spark.createDataFrame([(i, label if i % 10 else None) for i, _, label in rows if i % 4], "id long, label int")
    scores = {row["id"]: row["score"] for row in quality_scores(docs, labels).collect()}
    held_out = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows if i % 4 == 0]
    assert np.mean(held_out) > 0.95 and len(scores) == 603 and all(0 <= score <= 1 for score in scores.values())
    assert {row["score"] for row in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).count() == 0
