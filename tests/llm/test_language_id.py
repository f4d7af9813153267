import corpus_pipeline
from clicktrail.llm.language_id import _sampled, identified, markup_evidence, trigram_model
from pyspark.sql import functions as F

SENTENCES = {
    "en": "the quick brown fox thinks that this house is with the other things which they have",
    "de": "der schnelle braune fuchs denkt dass dieses haus nicht mit den anderen dingen ist die sie haben",
    "fr": "le renard brun pense que cette maison est avec les autres choses qu'ils ont dans leur jardin",
}
SCHEMA = "id long, text string, declared string, suffix string, host string, domain string, language string"


def test_texts_markup_and_hosts_speak_together(spark, prose):
    labelled = [(" ".join(prose.draw.choices(text.split(), k=12)), language) for language, text in SENTENCES.items() for _ in range(60)]
    languages, model = trigram_model(spark.createDataFrame(labelled, "text string, language string"))
    assert languages == ["de", "en", "fr"]
    rows = [(i, text, language, None, f"{language}.example", "example", "x") for i, (text, language) in enumerate(labelled)]
    rows += [(1000, "ok", "fr", None, "fr.example", "example", "x"), (1001, "ok", "de", None, "de.example", "example", "x"),
             (1002, None, "de", None, "de.example", None, None), (1003, " 12 % ", None, None, None, None, None), (1003, " 12 % ", None, None, None, None, None)]
    texts = spark.createDataFrame(rows, SCHEMA).drop("language")
    found = identified(texts, languages, model).collect()
    by_id = {row["id"]: row["language"] for row in found}
    assert len(found) == len(rows)
    assert sum(by_id[i] == language for i, (_, language) in enumerate(labelled)) >= 175
    assert [by_id[i] for i in (1000, 1001, 1002, 1003)] == ["fr", "de", "und", "und"]
    assert identified(texts.limit(0), languages, model).count() == 0
    assert {row["language"] for row in identified(texts, *trigram_model(spark.createDataFrame([], "text string, language string"))).collect()} == {"und"}


def test_texts_in_none_of_the_languages_are_unknown(spark, prose):
    labelled = [(" ".join(prose.draw.choices(text.split(), k=12)), language) for language, text in SENTENCES.items() for _ in range(60)]
    languages, model = trigram_model(spark.createDataFrame(labelled, "text string, language string"))
    junk = " ".join("".join(prose.draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12))  # random letters, made up for the test
    strange = ["kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan", "все люди рождаются свободными и равными", junk]
    rows = [(i, text, None, None, "mixed.example", None) for i, text in enumerate([*strange, *SENTENCES.values()])]
    found = identified(spark.createDataFrame(rows, SCHEMA.removesuffix(", language string")), languages, model).collect()
    assert [row["language"] for row in sorted(found, key=lambda row: row["id"])] == ["und", "und", "und", "en", "de", "fr"]


def test_rare_languages_are_learned_and_copies_count_once(spark, prose):
    rare = [(f"{text} {i}", language) for language, text in SENTENCES.items() if language != "en" for i in range(3)]
    common = [(prose.text(8), "en") for _ in range(3000)] + [(SENTENCES["en"], "en")] * 3000
    labelled = spark.createDataFrame([*common, *rare], "text string, language string")
    languages, chosen = _sampled(labelled, 100)
    texts = [(row["text"], row["language"]) for row in chosen.collect()]
    assert languages == ["de", "en", "fr"] == trigram_model(labelled, 100)[0]
    assert set(rare) <= set(texts) and len(set(texts)) == len(texts)
    assert 50 <= len(texts) - len(rare) <= 150


def test_wrong_and_missing_labels_are_set_right(spark, prose):
    rows = [(" ".join(prose.draw.choices(text.split(), k=12)), language) for language, text in SENTENCES.items() for _ in range(60)]
    rows += [(SENTENCES["fr"], "en"), (SENTENCES["de"], None), ("12 %", "en")]
    docs = spark.createDataFrame([(i, text, language, "mixed", len(text)) for i, (text, language) in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = {row["doc_id"]: row["lang"] for row in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert (kept[180], kept[181]) == ("fr", "de") and 182 not in kept and len(kept) == 182


def test_evidence_of_a_page(spark):
    html = "<html class=a lang='FR-fr'><script>var x='<p>';</script><p>Bon<br>jour</p></html>"
    page = spark.createDataFrame([("https://www.Example.co.fr:80/a?b", html), (None, None), ("nowhere", "<p>")], "url string, html string")
    rows = page.select(*[column.alias(name) for name, column in markup_evidence(F.col("url"), F.col("html")).items()]).collect()
    assert rows[0][1:] == ("fr", "fr", "www.example.co.fr", "co.fr") and rows[0]["text"].split() == ["Bon", "jour"]
    assert rows[1][1:] == (None,) * 4 == rows[2][1:]
