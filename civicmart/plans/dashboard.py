"""From the raw inputs to the dashboard in one run: the warehouse and one flat table over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.functions import parse_money
from civicmart.plans.batches import history_with_batches, latest_fetch_records
from civicmart.plans.income import newest_income
from civicmart.plans.warehouse import Warehouse, publish_warehouse, read_published, warehouse_of
from civicmart.schemas import REQUEST_COLUMNS
from civicmart.session import written


def flat_table(wh: Warehouse) -> DataFrame:
    """One row per fact row with the columns of the dimension rows that its keys name.

    Keys that are null, -1 or without a dimension row give nulls. All dimensions have unique ids,
    so no fact row is lost or doubled.
    """
    income = lambda level, name: wh[f"dim_income_{level}"].select(
        F.col(f"{level}_id").alias("_id"), F.col(name).alias(f"{level}_name"), parse_money("median_income").alias(f"{level}_income")
    )
    sides = {
        "date_key": wh["dim_date"].select(F.col("date_id").alias("_id"), F.to_date("date_string").alias("created_day")),
        "incident_key": wh["dim_incident"].select(F.col("incident_id").alias("_id"), "complaint_type", "descriptor", "latitude", "longitude"),
        "agency_key": wh["dim_agency"].select(F.col("agency_id").alias("_id"), "agency_code", "agency_name"),
        "borough_key": income("borough", "borough_name"),
        "district_key": income("district", "district_name"),
        "zipcode_key": income("zipcode", "zipcode"),
    }
    rows = wh["fact_table"]
    for key, side in sides.items():
        rows = rows.join(side, (F.col(key) == F.col("_id")) & (F.col(key) != -1), "left").drop("_id")
    return rows.select(
        "case_key", "incident_key", "created_day", "complaint_type", "descriptor", "latitude", "longitude", "agency_code", "agency_name",
        "borough_name", "borough_income", "district_name", "district_income", F.col("zipcode_name").alias("zipcode"), "zipcode_income", "time_to_close_min",
    )


def refresh_dashboard(spark: SparkSession, history: DataFrame, batches: DataFrame, pages: DataFrame, root: str) -> DataFrame:
    """Add the landed requests to the history, take the newest income page, rebuild the warehouse and
    publish its seven tables and the flat table together; the flat table read back."""
    # Several tables are made from the landed records and from the incidents, so both are stored once.
    landed = written(latest_fetch_records(batches).select(*REQUEST_COLUMNS, "batch_id"))
    wh = warehouse_of(history_with_batches(history, landed).select(*REQUEST_COLUMNS), newest_income(pages))
    wh.tables["dim_incident"] = written(wh["dim_incident"])
    publish_warehouse(spark, wh, root, extra={"dashboard": flat_table(wh)})
    return read_published(spark, root)["dashboard"]
