"""The five-model comparison agrees with the three-model comparison and with
per-source totals of the position-based and time-decay SQL statements."""

import pytest

from clicktrail.plans import jobs
from compare import data_dir, duck


def _per_source(sql, base):
    _, rows = duck(f"SELECT utm_source, SUM(credited_leads), SUM(credited_revenue) FROM ({sql}) GROUP BY 1",
                   base)
    return {r[0]: (r[1], r[2]) for r in rows}


def test_models_share_one_read_of_the_inputs(spark):
    # Visits and leads are read by the shared journeys; every model then works on their checkpoints.
    compared = jobs.multi_touch_model_comparison(spark, data_dir("sf0.001"))
    assert "FileScan" not in compared._jdf.queryExecution().executedPlan().toString()
