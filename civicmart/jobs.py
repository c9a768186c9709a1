"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds one Parquet table per name (service_requests, request_batches,
income_pages, income_staging). Jobs that write tables put them in a new folder under the
session's checkpoint root and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.plans import income, places, reports, requests as rq, warehouse
from civicmart.schemas import INCOME_COLUMNS, INCOME_LEVELS, REQUEST_COLUMNS
from civicmart.session import fresh_dir
from civicmart.sources import tables

# Default creation window of the window filters: one calendar year of history.
WINDOW_START = "2021-01-01T00:00:00"
WINDOW_END = "2021-12-31T23:59:59"

# The daily pulls whose windows cover the request history.
FIRST_RUN = dt.datetime(2020, 1, 3)
LAST_RUN = dt.datetime(2022, 10, 2)


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.current_requests(tables.requests(spark, tables_dir))


# --- request history ----------------------------------------------------------------------

def current_requests(spark, tables_dir):
    return _current(spark, tables_dir)


def request_durations(spark, tables_dir):
    return rq.request_durations(_current(spark, tables_dir))


def daily_requests_by_borough(spark, tables_dir):
    return rq.daily_requests_by_borough(_current(spark, tables_dir))


def weekly_complaint_trends(spark, tables_dir):
    return rq.weekly_complaint_trends(_current(spark, tables_dir))


def top_complaints_by_borough(spark, tables_dir):
    return rq.top_complaints_by_borough(_current(spark, tables_dir))


def channel_mix_by_borough(spark, tables_dir):
    return rq.channel_mix_by_borough(_current(spark, tables_dir))


def hotspot_grid_counts(spark, tables_dir):
    return rq.hotspot_grid_counts(_current(spark, tables_dir))


def resolution_percentiles_by_agency(spark, tables_dir):
    return rq.resolution_percentiles_by_agency(_current(spark, tables_dir))


def monthly_resolution_by_agency(spark, tables_dir):
    return rq.monthly_resolution_by_agency(_current(spark, tables_dir))


def approx_resolution_percentiles(spark, tables_dir):
    return rq.approx_resolution_percentiles(_current(spark, tables_dir))


def sla_compliance_by_agency_month(spark, tables_dir):
    return rq.sla_compliance_by_agency_month(_current(spark, tables_dir))


def closure_lag_histogram(spark, tables_dir):
    return rq.closure_lag_histogram(_current(spark, tables_dir))


def open_backlog_by_agency(spark, tables_dir):
    return rq.open_backlog_by_agency(_current(spark, tables_dir))


def approx_distinct_requests_by_zip(spark, tables_dir):
    return rq.approx_distinct_requests_by_zip(tables.requests(spark, tables_dir))


def heavy_hitter_locations(spark, tables_dir):
    return rq.heavy_hitter_locations(_current(spark, tables_dir))


def stratified_request_sample(spark, tables_dir):
    return rq.stratified_request_sample(_current(spark, tables_dir))


def volume_anomalies(spark, tables_dir):
    return rq.volume_anomalies(_current(spark, tables_dir))


def request_key_audit(spark, tables_dir):
    return rq.request_key_audit(tables.requests(spark, tables_dir))


def validate_requests(spark, tables_dir):
    """Write clean and quarantined rows to two tables; return the quarantined rows read back."""
    out = fresh_dir(spark, "validate_requests")
    tagged = rq.validation_reason(tables.requests(spark, tables_dir))
    checked = tagged.withColumn("_clean", F.col("reason").isNull())
    checked.filter("_clean").drop("reason", "_clean").write.parquet(os.path.join(out, "validated"))
    checked.filter(~F.col("_clean")).drop("_clean").write.parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "quarantine"))


def filter_request_window(spark, tables_dir):
    return rq.filter_request_window(tables.requests(spark, tables_dir), WINDOW_START, WINDOW_END)


def cap_window_rows(spark, tables_dir):
    return rq.cap_window_rows(tables.requests(spark, tables_dir), WINDOW_START, WINDOW_END, 10000)


def daily_request_pull(spark, tables_dir):
    """Pull each day's requests from the service's records into a new history, for every run of FIRST_RUN to LAST_RUN."""
    from civicmart.plans import daily_pull

    history = os.path.join(fresh_dir(spark, "daily_pull"), "history")
    return daily_pull.pull(tables.requests(spark, tables_dir), FIRST_RUN, LAST_RUN, history)


def income_at_creation(spark, tables_dir):
    return places.income_at_creation(_current(spark, tables_dir), tables.income_pages(spark, tables_dir))


def repair_request_locations(spark, tables_dir):
    return places.repair_request_locations(_current(spark, tables_dir))


def recurring_problems_by_agency(spark, tables_dir):
    return places.recurring_problems_by_agency(_current(spark, tables_dir))


# --- income pages and staging ------------------------------------------------------------

def html_table_rows(spark, tables_dir):
    from civicmart.sources.html import html_table_rows as rows

    return rows(tables.income_pages(spark, tables_dir))


def scrape_income_tables(spark, tables_dir):
    """Scrape every page and write its income tables as headed CSV files of the five income columns, one folder per level and page."""
    out = fresh_dir(spark, "scrape_income_tables")
    scraped = income.scrape_income_tables(tables.income_pages(spark, tables_dir)).cache()
    for level in INCOME_LEVELS:
        (scraped.filter(F.col("geo_level") == level)
         .select("page_id", *INCOME_COLUMNS)
         .write.mode("overwrite").partitionBy("page_id").option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(out, level)))
    return scraped


def stack_income_levels(spark, tables_dir):
    return income.stack_income_levels(tables.income_pages(spark, tables_dir))


def repair_income_staging(spark, tables_dir):
    """Repair staging and write one named table per level; return all three read back."""
    out = fresh_dir(spark, "repair_income_staging")
    repaired = income.repair_income_staging(tables.income_staging(spark, tables_dir))
    found = None
    for level in INCOME_LEVELS:
        repaired.filter(F.col("level") == level).select(*INCOME_COLUMNS).write.parquet(os.path.join(out, level))
        back = spark.read.parquet(os.path.join(out, level)).select(F.lit(level).alias("level"), *INCOME_COLUMNS)
        found = back if found is None else found.unionByName(back)
    return found


def parse_median_income(spark, tables_dir):
    return income.parse_median_income(income.repair_income_staging(tables.income_staging(spark, tables_dir)))


def income_edition_changes(spark, tables_dir):
    return income.income_edition_changes(tables.income_pages(spark, tables_dir))


# --- warehouse -------------------------------------------------------------------------------

def _warehouse(spark, tables_dir) -> warehouse.Warehouse:
    return warehouse.build_warehouse(tables.requests(spark, tables_dir), tables.income_staging(spark, tables_dir))


def _replaced(spark, name: str, table: DataFrame) -> DataFrame:
    """Write one warehouse table whole, in its declared form, and read it back."""
    out = os.path.join(fresh_dir(spark, "warehouse_tables"), name)
    warehouse.conform(table, name).write.parquet(out)
    return spark.read.parquet(out)


def build_dim_date(spark, tables_dir):
    return _replaced(spark, "dim_date", warehouse.dim_date(tables.requests(spark, tables_dir)))


def build_dim_agency(spark, tables_dir):
    return _replaced(spark, "dim_agency", warehouse.dim_agency(tables.requests(spark, tables_dir)))


def build_dim_incident(spark, tables_dir):
    return _replaced(spark, "dim_incident", warehouse.dim_incident(tables.requests(spark, tables_dir)))


def build_dim_income_borough(spark, tables_dir):
    return _replaced(spark, "dim_income_borough", warehouse.dim_income_borough(tables.income_staging(spark, tables_dir)))


def build_dim_income_district(spark, tables_dir):
    return _replaced(spark, "dim_income_district", warehouse.dim_income_district(tables.income_staging(spark, tables_dir)))


def build_dim_income_zipcode(spark, tables_dir):
    return _replaced(spark, "dim_income_zipcode", warehouse.dim_income_zipcode(tables.income_staging(spark, tables_dir)))


def build_fact_table(spark, tables_dir):
    return _replaced(spark, "fact_table", _warehouse(spark, tables_dir)["fact_table"])


def refresh_warehouse(spark, tables_dir):
    root = fresh_dir(spark, "warehouse")
    return warehouse.refresh_warehouse(
        spark, tables.requests(spark, tables_dir), tables.income_staging(spark, tables_dir), root
    )


def publish_declared_schema(spark, tables_dir):
    """Publish the warehouse and report every column as it was published."""
    root = fresh_dir(spark, "warehouse")
    warehouse.publish_warehouse(spark, _warehouse(spark, tables_dir), root)
    return warehouse.column_report(warehouse.read_published(spark, root))


def refresh_dashboard(spark, tables_dir):
    """Bring warehouse and dashboard up to date from history, landed pages and income pages."""
    from civicmart.plans import dashboard

    return dashboard.refresh_dashboard(
        spark, tables.requests(spark, tables_dir), tables.batches(spark, tables_dir), tables.income_pages(spark, tables_dir), fresh_dir(spark, "warehouse")
    )


def incidents_by_borough(spark, tables_dir):
    return reports.incidents_by_location(_warehouse(spark, tables_dir), "borough")


def incidents_by_district(spark, tables_dir):
    return reports.incidents_by_location(_warehouse(spark, tables_dir), "district")


def incidents_by_zipcode(spark, tables_dir):
    return reports.incidents_by_location(_warehouse(spark, tables_dir), "zipcode")


def service_by_borough_income(spark, tables_dir):
    return reports.service_by_income(_warehouse(spark, tables_dir), "borough")


def service_by_district_income(spark, tables_dir):
    return reports.service_by_income(_warehouse(spark, tables_dir), "district")


def service_by_zipcode_income(spark, tables_dir):
    return reports.service_by_income(_warehouse(spark, tables_dir), "zipcode")


def income_quintile_service(spark, tables_dir):
    return reports.income_quintile_service(_warehouse(spark, tables_dir))


def income_resolution_correlation(spark, tables_dir):
    return reports.income_resolution_correlation(_warehouse(spark, tables_dir))


def borough_income_gap(spark, tables_dir):
    return reports.borough_income_gap(_warehouse(spark, tables_dir))


def stale_open_requests_by_district(spark, tables_dir):
    return reports.stale_open_requests_by_district(_current(spark, tables_dir), warehouse.dim_income_district(tables.income_staging(spark, tables_dir)))


def fact_key_coverage(spark, tables_dir):
    return reports.fact_key_coverage(_warehouse(spark, tables_dir))


def agency_fanout_report(spark, tables_dir):
    return reports.agency_fanout_report(_warehouse(spark, tables_dir))


def load_report(spark, tables_dir):
    """Refresh the warehouse, write the report beside the new version, return it read back."""
    root = fresh_dir(spark, "warehouse")
    reqs = tables.requests(spark, tables_dir)
    wh = warehouse.build_warehouse(reqs, tables.income_staging(spark, tables_dir))
    warehouse.publish_warehouse(spark, wh, root)
    published = warehouse.read_published(spark, root)
    report = reports.load_report(published, warehouse.incident_key_stats(reqs))
    folder = warehouse.read_pointer(spark, root)["folder"]
    report.write.parquet(os.path.join(folder, "_load_report"))
    return spark.read.parquet(os.path.join(folder, "_load_report"))


# --- landed response pages -------------------------------------------------------------------

def parse_request_records(spark, tables_dir):
    from civicmart.sources.records import parse_request_records as parse

    return parse(tables.batches(spark, tables_dir))


def batch_validation_report(spark, tables_dir):
    """Classify every page; broken pages are also written to a quarantine table for review."""
    from civicmart.plans import batches as bt

    out = fresh_dir(spark, "batch_quarantine")
    b = tables.batches(spark, tables_dir)
    bt.broken_pages(b).write.parquet(out)
    return bt.batch_validation_report(b)


def schema_drift_report(spark, tables_dir):
    from civicmart.plans import batches as bt

    return bt.schema_drift_report(tables.batches(spark, tables_dir))


def fetch_window_audit(spark, tables_dir):
    from civicmart.plans import batches as bt

    return bt.fetch_window_audit(tables.batches(spark, tables_dir))


def window_coverage_report(spark, tables_dir):
    from civicmart.plans import batches as bt

    return bt.window_coverage_report(tables.batches(spark, tables_dir))


def ingest_request_window(spark, tables_dir):
    from civicmart.plans import batches as bt

    root = fresh_dir(spark, "request_history")
    return bt.ingest_request_window(spark, tables.batches(spark, tables_dir), root)


def history_with_batches(spark, tables_dir):
    from civicmart.plans import batches as bt

    landed = bt.latest_fetch_records(tables.batches(spark, tables_dir))
    return bt.history_with_batches(tables.requests(spark, tables_dir), landed)


def upsert_current_requests(spark, tables_dir):
    """Store the current requests as a keyed table, merge the latest fetches into it, and return it."""
    from civicmart.plans import batches as bt, current_table

    path = os.path.join(fresh_dir(spark, "current_requests"), "table")
    current_table.create(_current(spark, tables_dir), path)
    merged = current_table.merge(spark, path, bt.latest_fetch_records(tables.batches(spark, tables_dir)))
    return merged.select(*REQUEST_COLUMNS, "origin", "batch_id")


def request_status_history(spark, tables_dir):
    from civicmart.plans import batches as bt

    return bt.request_status_history(tables.batches(spark, tables_dir))


def incremental_fact_refresh(spark, tables_dir):
    """Publish a warehouse with its state from the history, then bring it up to date with the
    latest fetches by merging only the landed records into the state; return the new fact."""
    from civicmart.plans import batches as bt, incremental

    root = fresh_dir(spark, "warehouse")
    staging = tables.income_staging(spark, tables_dir)
    incremental.full_refresh_with_state(spark, tables.requests(spark, tables_dir), staging, root)
    landed = bt.latest_fetch_records(tables.batches(spark, tables_dir))
    incremental.incremental_refresh(spark, root, landed, staging)
    return warehouse.read_published(spark, root)["fact_table"]


def load_request_files(spark, tables_dir):
    """Leave each landed page as a headed file of its own, load all files into one history table
    and return it read back."""
    from civicmart.sources import csv_io

    root = fresh_dir(spark, "request_files")
    csv_io.write_page_files(tables.batches(spark, tables_dir), os.path.join(root, "files"))
    loaded = csv_io.read_headed_files(spark, os.path.join(root, "files")).withColumn("batch_id", csv_io.batch_of(F.col("file")))
    loaded.select("batch_id", *REQUEST_COLUMNS, "extra").write.parquet(os.path.join(root, "history"))
    return spark.read.parquet(os.path.join(root, "history"))


# --- streaming -------------------------------------------------------------------------------

def _stream_dirs(spark, name):
    root = fresh_dir(spark, name)
    return os.path.join(root, "table"), os.path.join(root, "_checkpoint")


def stream_ingest_batches(spark, tables_dir):
    from civicmart.streaming import pages

    out, ck = _stream_dirs(spark, "stream_ingest_batches")
    return pages.stream_ingest_batches(spark, tables.table_path(tables_dir, "request_batches"), out, ck)


def stream_daily_counts(spark, tables_dir):
    from civicmart.streaming import pages

    out, ck = _stream_dirs(spark, "stream_daily_counts")
    return pages.stream_daily_counts(spark, tables.table_path(tables_dir, "request_batches"), out, ck)


def stream_latest_request_state(spark, tables_dir):
    from civicmart.streaming import pages

    out, ck = _stream_dirs(spark, "stream_latest_request_state")
    return pages.stream_latest_request_state(spark, tables.table_path(tables_dir, "request_batches"), out, ck)


def stream_landing_lag(spark, tables_dir):
    from civicmart.streaming import pages

    out, ck = _stream_dirs(spark, "stream_landing_lag")
    return pages.stream_landing_lag(spark, tables.table_path(tables_dir, "request_batches"), out, ck)


def export_history_csv(spark, tables_dir):
    """Write the history as headed CSV into a new folder and return it read back by header name."""
    from civicmart.sources.csv_io import export_history_csv as export

    return export(spark, tables.requests(spark, tables_dir), os.path.join(fresh_dir(spark, "history_csv"), "csv"))


def duplicate_report_clusters(spark, tables_dir):
    from civicmart.plans.clusters import duplicate_report_clusters as clusters

    return clusters(_current(spark, tables_dir))


# --- learning --------------------------------------------------------------------------------

def predict_time_to_close(spark, tables_dir):
    from civicmart.plans import models

    return models.predict_time_to_close(_current(spark, tables_dir))


def classify_complaint_type(spark, tables_dir):
    from civicmart.plans import models

    return models.classify_complaint_type(_current(spark, tables_dir))


def geo_clusters(spark, tables_dir):
    from civicmart.plans import models

    return models.geo_clusters(_current(spark, tables_dir))


def forecast_daily_volume(spark, tables_dir):
    from civicmart.plans import models

    return models.forecast_daily_volume(_current(spark, tables_dir))
