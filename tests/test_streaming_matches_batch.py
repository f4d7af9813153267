"""After all input has streamed in, the live attribution tables equal the batch reports."""

import pytest

from clicktrail.plans import jobs
from compare import data_dir


@pytest.mark.parametrize("live, batch", [
    ("streaming_lead_attribution", "attribute_leads"),
    ("streaming_attributed_campaign_report", "aggregate_last_paid_click"),
])
def test_streamed_rows_equal_batch_rows(spark, live, batch):
    got, want = (getattr(jobs, name)(spark, data_dir("sf0.001")) for name in (live, batch))
    assert set(got.columns) == set(want.columns)
    assert sorted(map(repr, got.select(*want.columns).collect())) == sorted(map(repr, want.collect()))
