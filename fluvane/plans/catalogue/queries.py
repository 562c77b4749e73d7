"""Catalogue queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fluvane.plans.catalogue import audits, packages
from fluvane.sources.tables import read_table


def catalogue_list_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all catalogue datasets and their resources."""
    return packages.list_resources(read_table(spark, data_dir, "catalogue_packages"))


def catalogue_pick_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the resource to load per dataset: its first CSV, falling back to its first JSON."""
    return packages.pick_resource(read_table(spark, data_dir, "catalogue_packages"))


def catalogue_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return datasets matching the saved searches, with their first resource IDs."""
    return packages.search(read_table(spark, data_dir, "catalogue_packages"))


def catalogue_reconcile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fetched and expected record counts for each resource."""
    return audits.reconcile_record_counts(
        read_table(spark, data_dir, "catalogue_pages")
    )


def catalogue_preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each landed resource, one row per field."""
    return audits.preview_records(read_table(spark, data_dir, "catalogue_pages"))


def catalogue_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed record fields with the schema declared in the API responses."""
    return audits.detect_schema_drift(read_table(spark, data_dir, "catalogue_pages"))


def audit_source_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source date formats, with the parsed date range for each format."""
    return audits.profile_date_formats(read_table(spark, data_dir, "catalogue_pages"))
