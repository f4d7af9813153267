from clicktrail.llm import fingerprints as fp
from pyspark.sql import functions as F


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_estimates_come_near_the_sets(spark, prose):
    long, short = prose.text(6000), prose.text(40)
    mixed = " ".join(long.split()[:4500]) + " " + prose.text(1500)
    part = " ".join(long.split()[1000:2500])
    pairs = [(long, mixed), (long, part), (short, short + " end"), (short, long), (None, ""), (None, short), (long, long)]
    frame = spark.createDataFrame(pairs, "a string, b string").select(fp.fingerprint(F.col("a")).alias("a"), fp.fingerprint(F.col("b")).alias("b"))
    rows = frame.select(fp.likeness(F.col("a"), F.col("b")).alias("likeness"), fp.containment(F.col("b"), F.col("a")).alias("inside")).collect()
    for (a, b), row in zip(pairs, rows):
        one, other = shingles(a), shingles(b)
        assert abs(row["likeness"] - (len(one & other) / len(one | other) if one | other else 1)) < 0.07
    assert rows[1]["inside"] > 0.95 and rows[3]["inside"] < 0.05 and rows[4]["inside"] is None


def test_parts_merge_into_the_whole(spark, prose):
    """Whatever the sizes of the parts, their merged fingerprint keeps exactly the hashes of both that lie below the fraction."""
    pairs = [(prose.text(a), prose.text(b)) for a, b in [(3000, 50), (200, 200), (255, 9), (3, 1), (1, 1), (2, 0), (0, 0), (1, 400)]] + [(None, "one two")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        fp.merged(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("merged"),
        F.array_union(fp.shingle_hashes(F.col("a")), fp.shingle_hashes(F.col("b"))).alias("all")).collect()
    for row in rows:
        below = sorted({value for value in row["all"] if value < fp.BOUND})
        assert row["merged"] == (below or sorted(row["all"])[:1])


def test_texts_that_keep_only_their_smallest_hash(spark, prose):
    texts = [prose.word() for _ in range(40)]
    rows = spark.createDataFrame([(one, other) for one in texts for other in texts], "a string, b string")
    found = rows.select("a", "b", fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("likeness")).collect()
    assert all(row["likeness"] == float(row["a"] == row["b"]) for row in found)
