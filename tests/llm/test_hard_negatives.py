import math
import random

from pyspark.sql import functions as F

from clicktrail.llm.hard_negatives import hard_negatives

ROW = "id long, label int, vector array<float>, score string, anchor_id string"


def by_sorting_all(rows, positives=5, negatives=5, percent=80):
    """What the join should return, from every anchor's whole ranking."""
    usable = {id_: (label, [math.floor(256 * x) for x in vector]) for id_, label, vector, *_ in rows
              if id_ is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    found = set()
    for anchor, (label, own) in usable.items():
        if anchor % 10:
            continue
        scores = {id_: sum(a * b for a, b in zip(own, other)) for id_, (_, other) in usable.items()}
        ranked = sorted((id_ for id_ in usable if id_ != anchor), key=lambda id_: (-scores[id_], id_))
        for positive in [id_ for id_ in ranked if usable[id_][0] == label][:positives]:
            hard = [id_ for id_ in ranked if usable[id_][0] != label and percent * scores[positive] <= 100 * scores[id_] <= 100 * scores[positive]]
            found |= {(anchor, positive, rank + 1, id_, scores[positive], scores[id_]) for rank, id_ in enumerate(hard[:negatives])}
    return found


def test_matches_whole_rankings(spark):
    draw = random.Random(3)
    centres = [[draw.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(6)] for _ in range(4)]
    rows = [(n, n % 4, [x + draw.choice([0.0, 0.0, 0.25, 0.5]) for x in centres[draw.randrange(4)]], "s", "a") for n in range(300)]
    rows += [(n, n % 3, [0.5] * 6, "s", "a") for n in range(300, 360)]  # equal vectors: ties by id
    rows += [(400, None, [1.0] * 6, "s", "a"), (410, 1, None, "s", "a"), (420, 1, [1.0, None], "s", "a"), (430, 1, [float("nan")] * 6, "s", "a"),
             (440, 1, [float("inf")] * 6, None, None), (450, 2, [0.5, 0.5], None, None), (460, 2, [], None, None), (470, 7, [0.5] * 6, None, None)]
    repeated = rows + rows[100:200] + rows[300:330]
    table = spark.createDataFrame(repeated, ROW).repartition(7)
    found = [tuple(row) for row in hard_negatives(table, F.col("id") % 10 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_sorting_all(rows)
    assert hard_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0
    assert hard_negatives(table, F.col("id") < 0).count() == 0


def test_blocks_of_anchors_and_rows_change_nothing(spark, monkeypatch):
    draw = random.Random(5)
    rows = [(n, n % 2, [draw.random() for _ in range(4)], "s", "a") for n in range(200)]
    for name, size in {"ANCHORS": 7, "ROWS": 9, "TILE": 2}.items():
        monkeypatch.setattr(f"clicktrail.llm.hard_negatives.{name}", size)
    found = hard_negatives(spark.createDataFrame(rows, ROW).repartition(3), F.col("id") % 10 == 0, 2, 3, 95)
    assert {tuple(row) for row in found.collect()} == by_sorting_all([(id_, label, spark_float(vector)) for id_, label, vector, *_ in rows], 2, 3, 95)


def spark_float(vector):
    import numpy as np
    return [float(np.float32(x)) for x in vector]
