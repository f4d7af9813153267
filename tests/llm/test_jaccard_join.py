import re

import pytest

from clicktrail.llm.jaccard_join import similar_documents


def by_comparing_all(texts, words, percent):
    """Distinct shingles and smallest linked id per text, from all pairs."""
    sets = {}
    for key, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(own[i:i + words]) for i in range(len(own) - words + 1)} or ({tuple(own)} if own else set())
    least = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return {key: (len(sets[key]), least[key]) for key in sets}


@pytest.mark.parametrize("words, percent", [(5, 80), (3, 90), (1, 50)])
def test_components_match_all_pairs(spark, prose, odd_texts, words, percent):
    texts = dict(odd_texts)
    base = prose.text(120).split()
    for _ in range(40):  # near copies, some linked only through others
        copy = list(base)
        for _ in range(prose.draw.randint(0, 9)):
            copy[prose.draw.randrange(len(copy))] = prose.word()
        texts[len(texts)] = " ".join(copy) if prose.draw.random() < 0.8 else " ".join(copy).upper()
    docs = spark.createDataFrame([(key, text, "x", 1) for key, text in texts.items()], "doc_id long, text string, key string, n long").repartition(5)
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in similar_documents(docs, words, percent).collect()}
    assert found == by_comparing_all(texts, words, percent)


def test_repeated_rows_and_no_rows(spark, prose):
    text = prose.text(30)
    docs = spark.createDataFrame([(1, text), (1, text), (2, text + " more")], "doc_id long, text string")
    assert sorted(row["component_id"] for row in similar_documents(docs).collect()) == [1, 1, 1]
    assert similar_documents(docs.limit(0)).count() == 0
