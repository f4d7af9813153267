"""Every report with an SQL statement returns the same rows as that statement
run by DuckDB over the same Parquet files, on a regular and an odd sample."""

import pytest

from clicktrail.plans import analysis_sql, campaign_results_sql, io_sql, jobs
from clicktrail.streaming import streaming_sql
from compare import data_dir, diff_rows, duck, spark_rows

ORDERED = {"top_attributed_sales", "top_campaign_days", "top_conversion_paths"}
SQL = {**analysis_sql.BY_REPORT, **io_sql.BY_REPORT, **campaign_results_sql.BY_REPORT, **streaming_sql.BY_REPORT}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, name, sample):
    base = data_dir(sample)
    df = getattr(jobs, name)(spark, base)
    cols, want = duck(SQL[name], base)
    assert df.columns == cols
    problems = diff_rows(spark_rows(df), want, ordered=name in ORDERED)
    assert not problems, "\n".join(problems)
