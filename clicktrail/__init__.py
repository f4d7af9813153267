"""clicktrail: marketing attribution and campaign economics on Spark.

Every report is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own operators, so Catalyst plans, prunes and distributes the work.  The
``plans.jobs`` module wires them to Parquet inputs and table outputs.
"""

from clicktrail.config import AttributionConfig, DEFAULT_CONFIG

__all__ = ["AttributionConfig", "DEFAULT_CONFIG"]
