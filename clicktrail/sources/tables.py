"""Scans of the input tables with their fixed schemas.

Each table is one Parquet dataset (a file or a folder of files).  Reading
with an explicit schema means no inference pass over the files and a
stable result type; Catalyst still prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def scan(spark: SparkSession, location: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(location)


def scan_sessions(spark: SparkSession, location: str) -> DataFrame:
    return scan(spark, location, schemas.SESSIONS)


def scan_leads(spark: SparkSession, location: str) -> DataFrame:
    return scan(spark, location, schemas.LEADS)


def scan_lead_updates(spark: SparkSession, location: str) -> DataFrame:
    return scan(spark, location, schemas.LEAD_UPDATES)


def scan_ad_feed(spark: SparkSession, location: str, feed: str) -> DataFrame:
    """Reads one spend feed with its own schema (vk_ads stamps timestamps, ya_ads dates)."""
    return scan(spark, location, schemas.AD_FEEDS[feed])


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of the reports, as lazy DataFrames."""

    sessions: DataFrame
    leads: DataFrame
    feeds: dict  # feed name -> DataFrame
    lead_updates: DataFrame | None = None


def load_inputs(spark: SparkSession, base_dir: str, with_updates: bool = False) -> Inputs:
    """Binds the four report inputs (and optionally the CRM change feed) under ``base_dir``."""
    feeds = {name: scan_ad_feed(spark, table_path(base_dir, name), name) for name in schemas.AD_FEEDS}
    updates = scan_lead_updates(spark, table_path(base_dir, "lead_updates")) if with_updates else None
    return Inputs(
        sessions=scan_sessions(spark, table_path(base_dir, "sessions")),
        leads=scan_leads(spark, table_path(base_dir, "leads")),
        feeds=feeds,
        lead_updates=updates,
    )


def load_catalog_inputs(spark: SparkSession, database: str | None = None, with_updates: bool = False) -> Inputs:
    """Binds the same inputs to the catalog tables of ``database`` (by default the
    session's current one): ``sessions``, ``leads``, one table per feed and, on
    request, ``lead_updates``.  Columns are taken by name and cast to the fixed schemas."""
    def table(name, schema):
        df = spark.table(f"`{database}`.`{name}`" if database else f"`{name}`")
        return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])

    return Inputs(
        sessions=table("sessions", schemas.SESSIONS),
        leads=table("leads", schemas.LEADS),
        feeds={name: table(name, schema) for name, schema in schemas.AD_FEEDS.items()},
        lead_updates=table("lead_updates", schemas.LEAD_UPDATES) if with_updates else None,
    )
