from collections import Counter, defaultdict

import pytest

from clicktrail.llm.mixing import capped_shares, cheapest_flow, mixed
from clicktrail.llm.sharding import sharded


def test_shares_stop_at_the_cap():
    assert capped_shares([10, 100, 100], [1, 1, 1], 200) == [20, 90, 90]
    assert capped_shares([], [], 0) == []


def test_flow_reroutes_before_it_repeats():
    flow = cheapest_flow({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10})
    assert flow == {("a",): {"a": 10}, ("a", "b"): {"a": 0, "b": 10}}
    flow = cheapest_flow({("a",): 10, ("b",): 10}, {"a": 15, "b": 5})
    assert flow == {("a",): {"a": 15}, ("b",): {"b": 5}}


def test_mix_comes_near_its_quotas(spark, prose):
    rows = [(i, prose.draw.randint(0, 90) if i % 50 else None, prose.draw.choice([["a"], ["b"], ["a", "b"], [None], ["other"], [], None]), "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "id long, size long, sources array<string>, pattern string")
    quotas = {"a": 30_000, "b": 12_345, None: 20_000}
    found = mixed(docs, quotas, seed=4).collect()
    words = defaultdict(int)
    for row in found:
        assert row["taken"] in (0, row["size"] or 0, 2 * (row["size"] or 0))
        if row["taken"]:
            words[row["taken_for"]] += row["taken"]
    assert len(found) == 3000 and set(words) == set(quotas)
    assert all(abs(words[source] - quota) <= 200 for source, quota in quotas.items())
    again = mixed(docs.repartition(7), quotas, seed=4).collect()
    assert sorted((row["id"], row["taken"]) for row in again) == sorted((row["id"], row["taken"]) for row in found)


@pytest.mark.parametrize("share", [0.2, 0.5, 0.9])
def test_very_long_documents_do_not_exceed_the_quota(spark, prose, share):
    sizes = {source: [prose.draw.randint(1, 90) for _ in range(2000)] for source in "abcdefgh"}
    for own in sizes.values():
        own[0] = sum(own) // 2
    rows = [(f"{source}{i}", size, [source]) for source, own in sizes.items() for i, size in enumerate(own)]
    quotas = {source: int(share * sum(own)) for source, own in sizes.items()}
    found = mixed(spark.createDataFrame(rows, "id string, size long, sources array<string>"), quotas).collect()
    words = Counter()
    for row in found:
        words[row["sources"][0]] += row["taken"]
    assert len(found) == len(rows)
    assert all(abs(words[source] - quota) <= 200 for source, quota in quotas.items())


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "id long, size long, sources array<string>")
    assert mixed(docs, {"a": 5}).count() == 0


@pytest.mark.parametrize("shards", [1, 5])
def test_shards_are_even_and_keep_groups(spark, prose, shards):
    groups = [None] * 300 + [f"pair{i // 2}" for i in range(100)] + ["large"] * 200 + ["alone"]
    docs = spark.createDataFrame([(i if i % 97 else None, group, 1) for i, group in enumerate(groups)], "id long, group string, n long").repartition(3)
    rows = sharded(docs, shards).collect()
    sizes = Counter(row["shard"] for row in rows)
    assert len(rows) == len(groups) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((row["shard"], row["slot"]) for row in rows) == [(s, i) for s in sorted(sizes) for i in range(sizes[s])]
    pairs = defaultdict(set)
    for row in rows:
        if row["id"] is not None and (row["group"] or "").startswith("pair"):
            pairs[row["group"]].add(row["shard"])
    assert sum(len(own) > 1 for own in pairs.values()) <= 2
    assert sharded(docs.limit(0), shards).count() == 0
