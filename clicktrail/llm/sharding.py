"""Sharding by balanced label propagation.

Documents that are linked -- here, that share a group -- should lie in one
shard, while all shards hold the same number of rows.  Every linked document
starts in a shard chosen by its id.  In each round groups name the shard that
most of their members are in, members move there as far as its quota allows,
and groups that found no room look for another shard.  Documents without links
then fill the shards up to equal counts.

A group too large for a shard is first cut into cells of at most half a shard.
Joins with groups and cells deal the members of a large one to many tasks.
The driver sees only counts per shard and hashed bucket, whose number doesn't
depend on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.common import checkpointed, set_aside

#: Steps in which a round admits movers to a shard.
STEPS = 512

#: Rows that a task numbers together.
BUCKET = 5_000

#: Parts that the members of a group are counted in.
SPREAD = 256

#: Members of a cell that learn together which shard it names.
SLICE = 500


def _by_shard(values: list[int], shard: Column) -> Column:
    return F.element_at(F.array(*[F.lit(int(value)) for value in values]), shard + 1)


def _shard_of(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("shard")), F.lit(shards)).cast("int")


def propagated(links: DataFrame, shards: int, quota: int, rounds: int = 8) -> DataFrame:
    """A shard for every id in ``links`` (``id``, ``group``; an id may be in several groups).

    Groups of one member and null groups link nothing.  A shard takes at most
    ``quota`` ids from other shards and its own together, as far as those that
    start there allow.
    """
    links = links.where("group is not null").distinct().withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(SPREAD)))
    sized = links.groupBy("group", "part").agg(F.count("*").alias("n")).select(
        "group", "part", F.sum("n").over(Window.partitionBy("group")).alias("members")).where("members > 1")
    cells = F.ceil(F.col("members") / max(1, quota // 2))
    slices = F.ceil(F.col("members") / cells / SLICE)
    links = checkpointed(links.join(sized, ["group", "part"]).select(
        "id", F.xxhash64("group", F.pmod(F.xxhash64("id", F.lit("cell")), cells)).alias("cell"),
        F.pmod(F.xxhash64("id", F.lit("slice")), slices).alias("slice"), slices.alias("slices")))
    state = links.select("id").distinct().withColumn("shard", _shard_of(F.col("id"), shards))
    room = [quota] * shards
    for turn in range(rounds):
        counts = links.join(state, "id").groupBy("cell", "slices", "shard").agg(F.count("*").alias("here"))
        fits = _by_shard(room, F.col("shard"))
        size = F.sum("here").over(Window.partitionBy("cell"))
        tie = F.xxhash64("cell", "shard")
        named = (counts.withColumn("size", size).groupBy("cell", "slices").agg(
            F.max(F.when(F.col("size") - F.col("here") <= fits, F.struct("here", tie.alias("tie"), "shard"))).alias("best"))
            .where("best is not null").select("cell", "best", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice")))
        votes = (links.join(named, ["cell", "slice"])
                 .groupBy("id", F.col("best.shard").alias("to")).agg(F.sum("best.here").alias("votes"), F.min("cell").alias("cell"))
                 .groupBy("id").agg(F.max(F.struct("votes", "cell", "to")).alias("vote")))
        step = F.pmod(F.xxhash64("vote.cell", F.lit(turn)), F.lit(STEPS)).cast("int")
        wishes = checkpointed(state.join(votes, "id", "left").select(
            "id", "shard", F.coalesce("vote.to", "shard").alias("to"), F.coalesce(step, F.lit(0)).alias("step")))
        demand = wishes.groupBy("shard", "to", "step").agg(F.count("*").alias("n")) \
            .groupBy("to", F.when(F.col("shard") == F.col("to"), -1).otherwise(F.col("step")).alias("step")) \
            .agg(F.sum("n").alias("n")).collect()
        room, admitted, full = [quota] * shards, [0] * shards, set()
        for row in sorted(demand, key=lambda row: row["step"]):
            to = row["to"]
            if row["step"] < 0:
                room[to] -= row["n"]
            elif to not in full and row["n"] <= room[to]:
                room[to] -= row["n"]
                admitted[to] = row["step"] + 1
            else:
                full.add(to)
        moves = F.col("step") < _by_shard(admitted, F.col("to"))
        state = wishes.select("id", F.when(moves, F.col("to")).otherwise(F.col("shard")).alias("shard"))
        if not any(row["step"] >= 0 for row in demand):
            break
    return state


def sharded(docs: DataFrame, shards: int, rounds: int = 8) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0 in each shard, without gaps).

    ``docs`` has ``id`` and ``group``; rows with equal groups belong together.
    The numbers of rows in two shards differ by one at most.  Repeated ids stay
    together; null ids and null groups link nothing.  Other columns are kept,
    unless they are named like the results.
    """
    docs, kept = set_aside(docs, ["id", "group"], ["shard", "slot"])
    total = docs.count()
    targets = [total // shards + (shard < total % shards) for shard in range(shards)]
    placed = propagated(docs.where("id is not null").select("id", "group"), shards, max(1, total // shards), rounds)
    rows = docs.join(placed.withColumnRenamed("shard", "_linked"), "id", "left").select(
        *[docs[name] for name in docs.columns],
        F.coalesce("_linked", _shard_of(F.coalesce(F.col("id").cast("string"), F.lit("")), shards)).alias("_shard"),
        F.col("_linked").isNull().cast("int").alias("_free"))
    buckets = 1 + total // (shards * BUCKET)
    rows = checkpointed(rows.withColumn("_bucket", F.pmod(F.xxhash64("id", F.lit("slot")), F.lit(buckets))))
    key = ["_shard", "_free", "_bucket"]
    counts = rows.groupBy(*key).agg(F.count("*").alias("n"))
    before = Window.partitionBy("_shard").orderBy("_free", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    filled = {row["_shard"]: row["n"] for row in counts.groupBy("_shard").agg(F.sum("n").alias("n")).collect()}
    filled = [filled.get(shard, 0) for shard in range(shards)]
    by_size = sorted(range(shards), key=lambda shard: -filled[shard])
    targets = [targets[by_size.index(shard)] for shard in range(shards)]
    number = F.row_number().over(Window.partitionBy(*key).orderBy("id")) - 1
    placed = rows.withColumn("_number", number).join(starts, key).withColumn("_slot", F.col("_start") + F.col("_number"))
    return _levelled(placed, filled, targets).select(*kept, "shard", "slot")


def _levelled(rows: DataFrame, filled: list[int], targets: list[int]) -> DataFrame:
    """Rows beyond the target of their shard take, in order, the slots that others lack."""
    surplus, gaps, before, reached = [], [], 0, 0
    for have, want in zip(filled, targets):
        surplus.append(before - want)
        before += max(0, have - want)
    over = F.col("_slot") + _by_shard(surplus, F.col("_shard"))
    shard, slot = F.lit(None).cast("int"), F.lit(None).cast("long")
    for number, (have, want) in enumerate(zip(filled, targets)):
        if want > have:
            gaps.append((number, reached, have))
            reached += want - have
    for number, start, have in reversed(gaps):
        inside = over < start + targets[number] - have
        shard = F.when(inside, F.lit(number)).otherwise(shard)
        slot = F.when(inside, over - start + have).otherwise(slot)
    stays = F.col("_slot") < _by_shard(targets, F.col("_shard"))
    return rows.withColumn("shard", F.when(stays, F.col("_shard")).otherwise(shard)) \
        .withColumn("slot", F.when(stays, F.col("_slot")).otherwise(slot).cast("long"))
