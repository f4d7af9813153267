"""Document fingerprints as threshold-scaled sketches, built from column expressions alone.

A fingerprint keeps the hash of every five-word shingle that lies below a fixed
fraction of the hash range, the same for all texts.  Unlike a sketch of fixed
size it grows with the document, so the overlap of a short text with a long one
can be estimated, and fingerprints of parts merge into exactly that of all
their shingles together.  A text of which no hash lies below the fraction keeps
its smallest one, which tells it from others but enters no estimate.

A fingerprint is a sorted array of hashes; ``as_text`` writes it as a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5

#: One in so many hashes is kept.
SCALE = 2

#: Hashes are signed 64-bit numbers; those below this one are kept.
BOUND = -(1 << 63) + (1 << 64) // SCALE

SPACE = r"[\x20\x09-\x0D]+"


def shingle_hashes(text: Column) -> Column:
    """Hashes of the runs of five words; of all words for a shorter text; none without words or for null."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda word: word != "")
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def runs(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) - (SHINGLE - 1))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(values, i + (k - 1)) for k in range(SHINGLE)]))

    def whole(values: Column) -> Column:
        return F.when(F.size(values) >= SHINGLE, runs(values)).when(
            F.size(values) > 0, F.array(F.xxhash64(values))).otherwise(F.array().cast("array<bigint>"))

    return F.transform(F.array(hashes), whole)[0]


def _below(hashes: Column) -> Column:
    return F.filter(hashes, lambda value: value < BOUND)


def _kept(hashes: Column) -> Column:
    """What a fingerprint keeps of ``hashes``, sorted."""
    return F.transform(F.array(_below(hashes)), lambda below: F.when(F.size(below) > 0, F.array_sort(F.array_distinct(below)))
                       .when(F.size(hashes) > 0, F.array(F.array_min(hashes))).otherwise(below))[0]


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text``; equal texts have equal ones, and null, empty and wordless texts an empty one."""
    return F.transform(F.array(shingle_hashes(text)), _kept)[0]


def likeness(first: Column, second: Column) -> Column:
    """Estimated share of all shingles of two texts that both have (0 to 1); 1 for equal fingerprints, empty ones included."""
    one, other = _below(first), _below(second)
    both = F.size(F.array_intersect(one, other))
    either = F.size(one) + F.size(other) - both
    return F.when(first == second, 1.0).when(either == 0, 0.0).otherwise(both / either)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has; null if ``part`` has no hash below the fraction."""
    one = _below(part)
    return F.when(F.size(one) > 0, F.size(F.array_intersect(one, _below(whole))) / F.size(one))


def merged(first: Column, second: Column) -> Column:
    """The fingerprint of two texts' shingles together."""
    return _kept(F.array_union(first, second))


def as_text(sketch: Column) -> Column:
    """``sketch`` as its hashes in hexadecimal."""
    return F.array_join(F.transform(sketch, lambda value: F.hex(value)), " ")
