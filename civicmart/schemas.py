"""Column lists and schemas shared by the jobs."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# The twenty text fields of a service request, in the order the history file holds them.
REQUEST_COLUMNS = [
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "resolution_description",
    "borough",
    "city",
    "incident_zip",
    "latitude",
    "longitude",
    "incident_address",
    "location_type",
    "status",
    "resolution_action_updated_date",
    "community_board",
    "bbl",
    "open_data_channel_type",
]

REQUEST_SCHEMA = StructType([StructField(c, StringType(), True) for c in REQUEST_COLUMNS])

RECORD_SCHEMA = StructType(
    REQUEST_SCHEMA.fields + [StructField("extra", MapType(StringType(), StringType()), True)]
)

# The five columns of a scraped income table.
INCOME_COLUMNS = [
    "location",
    "all_households",
    "families",
    "families_with_children",
    "families_without_children",
]

INCOME_LEVELS = ["borough", "district", "zipcode"]

# Warehouse tables, in the order a refresh builds them (dimensions first).
WAREHOUSE_TABLES = [
    "dim_date",
    "dim_agency",
    "dim_incident",
    "dim_income_borough",
    "dim_income_district",
    "dim_income_zipcode",
    "fact_table",
]

FACT_KEYS = [
    "incident_key",
    "agency_key",
    "borough_key",
    "district_key",
    "zipcode_key",
    "date_key",
]

FACT_SCHEMA = StructType(
    [StructField("case_key", LongType(), True)]
    + [StructField(k, LongType(), True) for k in FACT_KEYS]
    + [StructField("time_to_close_min", IntegerType(), True)]
)

# Text widths of the warehouse columns; longer values are cut on load.
AGENCY_CODE_WIDTH = 5
NAME_WIDTH = 20
TEXT_WIDTH = 200

# Fixed schemas of the seven warehouse tables.
WAREHOUSE_SCHEMAS = {
    "dim_date": StructType(
        [StructField("date_id", LongType()), StructField("date_string", StringType())]
        + [StructField(c, IntegerType()) for c in ("date_year", "date_month", "date_day", "date_quarter", "date_weekday", "date_week")]
    ),
    "dim_agency": StructType(
        [StructField("agency_id", LongType()), StructField("agency_code", StringType()), StructField("agency_name", StringType())]
    ),
    "dim_incident": StructType(
        [StructField("incident_id", LongType())]
        + [StructField(c, StringType()) for c in ("complaint_type", "descriptor", "description", "borough", "district", "zip_code", "latitude", "longitude")]
    ),
    "dim_income_borough": StructType(
        [StructField("borough_id", LongType()), StructField("borough_name", StringType()), StructField("median_income", StringType())]
    ),
    "dim_income_district": StructType(
        [StructField("district_id", LongType()), StructField("district_name", StringType()), StructField("median_income", StringType())]
    ),
    "dim_income_zipcode": StructType(
        [StructField("zipcode_id", LongType()), StructField("zipcode", StringType()), StructField("median_income", StringType())]
    ),
    "fact_table": FACT_SCHEMA,
}

# Width of each text column of the warehouse; TEXT_WIDTH where none is named.
WAREHOUSE_WIDTHS = {"agency_code": AGENCY_CODE_WIDTH, "date_string": 45, "borough_name": NAME_WIDTH, "district_name": NAME_WIDTH, "zipcode": NAME_WIDTH}

STAGING_SCHEMA = StructType(
    [StructField("source_file", StringType())] + [StructField(f"col{i}", StringType()) for i in range(5)]
)
