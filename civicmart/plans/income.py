"""Median-income tables: scraping stored ranking pages and repairing staged income files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions import drop_suffix, keep_suffix, parse_money, recode
from civicmart.schemas import INCOME_COLUMNS
from civicmart.sources.html import html_table_rows

# Zero-based, half-open row ranges of the three sections of the ranking table.
SECTIONS = {"borough": (4, 9), "district": (10, 69), "zipcode": (70, None)}

# Whole-value recodes applied to upper-cased district names (compound names kept as one).
DISTRICT_RECODES = {
    "ELMHURST/CORONA": "ELMHURST",
    "JAMAICA/ST. ALBANS": "JAMAICA",
    "REGO PARK/FOREST HILLS": "REGO PARK",
    "FRESH MEADOWS/BRIARWOOD": "FRESH MEADOWS",
    "RIDGEWOOD/GLENDALE": "RIDGEWOOD",
    "SUNNYSIDE/WOODSIDE": "Sunnyside",
}

# District names that get an added copy under their second name, after the recodes.
DISTRICT_ALIASES = {"ELMHURST": "CORONA", "REGO PARK": "FOREST HILLS", "Sunnyside": "WOODSIDE"}

# Staged file name fragment -> level.
STAGING_LEVELS = {"boroughs": "borough", "districts": "district", "zipcodes": "zipcode"}


def _sectioned(pages: DataFrame, sections: dict = SECTIONS) -> DataFrame:
    """Table rows named by position and tagged with their section and in-section row number."""
    rows = html_table_rows(pages)
    level = None
    start = None
    for name, (lo, hi) in sections.items():
        cond = F.col("row_idx") >= lo
        if hi is not None:
            cond = cond & (F.col("row_idx") < hi)
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
        start = F.when(cond, F.lit(lo)) if start is None else start.when(cond, F.lit(lo))
    named = [F.try_element_at("cells", F.lit(i + 1)).alias(c) for i, c in enumerate(INCOME_COLUMNS)]
    return (
        rows.select("page_id", level.alias("geo_level"), (F.col("row_idx") - start).cast("int").alias("row_idx"), *named)
        .filter(F.col("geo_level").isNotNull())
    )


def stack_income_levels(pages: DataFrame, sections: dict = SECTIONS) -> DataFrame:
    """All three sections as one table; district labels only lose their code suffix."""
    s = _sectioned(pages, sections)
    loc = (
        F.when(F.col("geo_level") == "zipcode", keep_suffix("location", 5))
        .when(F.col("geo_level") == "district", drop_suffix("location", 6))
        .otherwise(F.col("location"))
    )
    return s.withColumn("location", loc).select("page_id", "geo_level", "row_idx", *INCOME_COLUMNS)


def scrape_income_tables(
    pages: DataFrame,
    recodes: dict[str, str] = DISTRICT_RECODES,
    aliases: dict[str, str] = DISTRICT_ALIASES,
    sections: dict = SECTIONS,
) -> DataFrame:
    """Cleaned borough, district and ZIP income rows of every stored ranking page.

    Districts lose their code suffix, are upper-cased and recoded, and the aliased names get
    an added copy. ZIP labels keep their last five characters. Money stays text.
    """
    s = stack_income_levels(pages, sections)
    district = F.col("geo_level") == "district"
    cleaned = F.when(district, recode(F.upper("location"), recodes)).otherwise(F.col("location"))
    s = s.withColumn("location", cleaned)
    extra = F.array().cast("array<string>")
    for name, alias in aliases.items():
        extra = F.when(district & (F.col("location") == name), F.array(F.lit(alias))).otherwise(extra)
    names = F.concat(F.array("location"), extra)
    return s.withColumn("location", F.explode(names)).select("page_id", "geo_level", "row_idx", *INCOME_COLUMNS)


def scrape_dated(pages: DataFrame) -> DataFrame:
    """The scraped rows of every distinct page with its fetched_at and html, also where pages share an id."""
    keyed = pages.distinct().withColumn("_key", F.xxhash64("page_id", "fetched_at", "url", "html"))
    rows = scrape_income_tables(keyed.withColumn("page_id", F.col("_key")).drop("_key")).withColumnRenamed("page_id", "_key")
    return rows.join(keyed.select("_key", "page_id", "fetched_at", "html"), "_key")


def newest_income(pages: DataFrame) -> DataFrame:
    """The income rows (level and the five income columns) of the newest page that has any: the one
    fetched last, then with the largest id, then with the greatest text."""
    rows = scrape_dated(pages)
    newest = rows.agg(F.max_by("_key", F.struct("fetched_at", "page_id", "html")).alias("_key"))
    return rows.join(newest, "_key", "left_semi").select(F.col("geo_level").alias("level"), *INCOME_COLUMNS)


def repair_income_staging(staging: DataFrame, levels: dict[str, str] = STAGING_LEVELS) -> DataFrame:
    """Staged income rows named and levelled, with header rows loaded as data removed."""
    level = None
    for frag, name in levels.items():
        cond = F.col("source_file").contains(frag)
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    named = staging.select(
        level.alias("level"), *[F.col(f"col{i}").cast("string").alias(c) for i, c in enumerate(INCOME_COLUMNS)]
    ).filter(F.col("level").isNotNull())
    header = F.lit(True)
    for c in INCOME_COLUMNS:
        header = header & (F.col(c) == F.lit(c))
    return named.filter(~F.coalesce(header, F.lit(False)))


def parse_median_income(repaired: DataFrame) -> DataFrame:
    """Repaired income rows with all_households read as a number."""
    return repaired.select("level", "location", "all_households", parse_money("all_households").alias("median_income"))


def income_edition_changes(pages: DataFrame) -> DataFrame:
    """Each area's median income per page edition, beside the nearest earlier edition's value."""
    editions = pages.select("page_id", "fetched_at").distinct()
    rows = scrape_income_tables(pages).select(
        "page_id", "geo_level", "location", parse_money("all_households").alias("median_income")
    )
    counted = rows.groupBy("geo_level", "location", "page_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("median_income").alias("median_income")
    ).filter(F.col("_n") == 1)
    dated = counted.join(editions, "page_id")
    w = Window.partitionBy("geo_level", "location").orderBy("fetched_at", "page_id")
    prev = F.lag("median_income").over(w)
    out = dated.withColumn("previous_income", prev)
    change = F.when(
        F.col("median_income").isNotNull() & F.col("previous_income").isNotNull() & (F.col("previous_income") != 0),
        F.lit(100.0)
        * (F.col("median_income").cast("double") - F.col("previous_income").cast("double"))
        / F.col("previous_income").cast("double"),
    )
    return out.select(
        "geo_level",
        "location",
        "page_id",
        "fetched_at",
        F.col("median_income").cast("decimal(12,2)"),
        F.col("previous_income").cast("decimal(12,2)"),
        change.cast("double").alias("change_pct"),
    )
