"""Finding secrets in texts, with a trigram index in front of the patterns.

A pattern can match only texts that hold certain runs of three characters.
Which ones is derived from the pattern itself, as a choice between sets of
trigrams that must all occur.  The index lists, for each of these trigrams, the
texts that have it; intersecting its lists leaves a pattern few texts to search.
A pattern without a mandatory trigram searches every text.

The index and the search are column expressions; only the short derivation
from the patterns is Python, run once when the plan is made.
"""

from __future__ import annotations

from re import _constants as parts
from re import _parser as patterns
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.common import checkpointed, small_or_shuffled


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("repository_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("login_in_address", r"[a-z]+://[^\s/:@]+:[^\s/:@]+@"),
)

#: Spans that are added to one array before another begins, so that long texts take linear time.
CHUNK = 256

SPAN = "array<struct<start:bigint,rank:int,end:bigint>>"


def _runs(tree, most: int = 64) -> list[tuple[str, ...]]:
    """The ways through a parsed pattern, each as the literal runs that it must contain; "" stands for anything between."""
    ways = [("",)]
    for kind, value in tree:
        if kind is parts.LITERAL:
            step = [(chr(value).lower(),)]
        elif kind is parts.IN and len(value) <= 8 and all(one[0] is parts.LITERAL for one in value):
            step = sorted({(chr(one[1]).lower(),) for one in value})
        elif kind is parts.SUBPATTERN:
            step = _runs(value[3])
        elif kind is parts.BRANCH:
            step = [way for branch in value[1] for way in _runs(branch)]
        elif kind is parts.MAX_REPEAT and value[:2] == (0, 1):
            step = [("",), *_runs(value[2])]
        elif kind is parts.MAX_REPEAT and value[0] > 0:
            step = [(*way, "") for way in _runs(value[2])]
        else:
            step = [("", "")]
        if len(ways) * len(step) > most:
            step = [("", "")]
        ways = [(*way[:-1], way[-1] + more[0], *more[1:]) for way in ways for more in step]
    return ways


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a text that ``pattern`` matches has all of at least one set.  An empty list: any text may match."""
    sets = {frozenset(run[i:i + 3] for run in way for i in range(len(run) - 2)) for way in _runs(patterns.parse(pattern))}
    return [] if frozenset() in sets else sorted((own for own in sets if not any(other < own for other in sets)), key=sorted)


def postings(docs: DataFrame, grams: list[str]) -> DataFrame:
    """The index: a row (``gram``, ``id``) for each of ``grams`` that a text has, in any case."""
    docs = docs.select("id", F.lower("text").alias("lower"))
    held = F.array(*[F.when(F.contains("lower", F.lit(gram)), gram) for gram in grams])
    return docs.select("id", F.explode(F.array_compact(held)).alias("gram")).select("gram", "id")


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per ``id`` the ``kinds`` whose trigrams its text has, found by intersecting the lists of the index."""
    terms = [(rule.kind, choice, gram, len(own)) for rule in rules for choice, own in enumerate(trigram_query(rule.pattern)) for gram in sorted(own)]
    asked = F.create_map(*[part for gram in sorted({term[2] for term in terms}) for part in (F.lit(gram), F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(choice).alias("choice"), F.lit(size).alias("size"))
        for kind, choice, other, size in terms if other == gram]))])
    index = postings(docs, sorted({term[2] for term in terms})).distinct()
    met = index.select("id", F.explode(asked[F.col("gram")]).alias("term")).groupBy("id", "term").agg(F.count("*").alias("have"))
    return met.where("have = term.size").groupBy("id").agg(F.collect_set("term.kind").alias("kinds"))


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where ``text`` has matches of ``rule``, left to right without overlaps, in characters; ends are exclusive."""
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    found = F.arrays_zip(F.transform(between, lambda own: F.length(own)).alias("gap"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda own: F.length(own)).alias("size"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda own: F.length(own)).alias("checked"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("open"), F.array().cast(f"array<{SPAN}>").alias("full"))

    def further(state: Column, own: Column) -> Column:
        begin = state["at"] + own["gap"]
        end = begin + F.coalesce(own["size"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        counts, fills = own["checked"] >= rule.least, F.size(state["open"]) >= CHUNK
        return F.struct(
            end.alias("at"),
            F.when(counts & fills, span).when(counts, F.concat(state["open"], span)).otherwise(state["open"]).alias("open"),
            F.when(counts & fills, F.concat(state["full"], F.array(state["open"]))).otherwise(state["full"]).alias("full"))

    return F.aggregate(found, start, further, lambda state: F.concat(F.flatten(state["full"]), state["open"]))


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` (``id``, ``text``) with ``found``: the spans of all secrets by start, then by place of their rule in ``rules``.

    A span has ``start``, ``rank`` (the rule's place, from 0) and ``end``.
    Null and empty texts have none.  Every row stays, repeated ones too, and
    rows that share an id are searched apart; other columns are left out.
    """
    docs = docs.select("id", "text")
    likely = small_or_shuffled(checkpointed(candidates(docs, rules))).withColumnRenamed("id", "likely_id")
    docs = docs.join(likely, F.col("id").eqNullSafe(F.col("likely_id")), "left")
    none = F.array().cast(SPAN)
    each = []
    for rank, rule in enumerate(rules):
        searched = F.col("text").rlike(rule.pattern)
        if trigram_query(rule.pattern):
            searched = F.array_contains("kinds", rule.kind) & searched
        each.append(F.when(searched, spans(F.col("text"), rule, rank)).otherwise(none))
    return docs.select("id", "text", F.array_sort(F.concat(*each)).alias("found"))


def written(found: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(found, lambda own: F.concat_ws(":", F.get(kinds, own["rank"]), own["start"], own["end"])), ",")
