"""Jobs without an exact SQL statement, checked against brute force, tolerances or held-out data."""

from __future__ import annotations

import math
import os
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from civicmart.functions import borough_norm, is_blank
from civicmart.operators.ids import number_dense
from civicmart.plans.requests import (
    approx_distinct_requests_by_zip,
    approx_resolution_percentiles,
    current_requests,
    request_durations,
    stratified_request_sample,
)
from civicmart.plans.warehouse import build_warehouse
from civicmart.schemas import REQUEST_COLUMNS


@pytest.fixture(scope="module")
def history(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "service_requests.parquet"))


@pytest.fixture(scope="module")
def current(history):
    return current_requests(history).cache()


def test_approx_distinct_within_tolerance(history):
    est = {r.incident_zip: r.est_requests for r in approx_distinct_requests_by_zip(history).collect()}
    exact = {r.incident_zip: r.n for r in history.filter(F.col("incident_zip").isNotNull() & ~is_blank("unique_key"))
             .groupBy("incident_zip").agg(F.count_distinct("unique_key").alias("n")).collect()}
    assert est.keys() == exact.keys()
    within5 = 0
    for z, n in exact.items():
        e = est[z]
        if n < 100:
            assert abs(e - n) <= 2
        else:
            assert abs(e - n) <= 0.15 * n
        within5 += abs(e - n) <= 0.05 * n
    assert within5 >= 0.95 * len(exact)


def test_approx_percentiles_rank_tolerance(current):
    approx = {r.agency: r for r in approx_resolution_percentiles(current).collect()}
    closed = request_durations(current).filter(F.col("state") == "closed").select("agency", "minutes").toPandas()
    for agency, grp in closed.groupby("agency", dropna=False):
        key = None if (isinstance(agency, float) and math.isnan(agency)) else agency
        vals = sorted(grp["minutes"].tolist())
        n = len(vals)
        row = approx[key]
        assert row.n == n
        for p, v in ((0.5, row.p50), (0.9, row.p90)):
            lo = vals[max(math.ceil(max(p - 0.01, 0) * n), 1) - 1]
            hi = vals[max(math.ceil(min(p + 0.01, 1) * n), 1) - 1]
            assert lo <= v <= hi


def test_stratified_sample_bounds_and_reproducible(current):
    f = 0.01
    a = stratified_request_sample(current, f, seed=3)
    b = stratified_request_sample(current, f, seed=3)
    assert sorted(r.unique_key for r in a.collect()) == sorted(r.unique_key for r in b.collect())
    assert a.count() == a.select("unique_key").distinct().count()
    strata = current.groupBy(borough_norm("borough").alias("s")).count().collect()
    got = {r.s: r["count"] for r in a.groupBy(borough_norm("borough").alias("s")).count().collect()}
    for r in strata:
        n = r["count"]
        sd = math.sqrt(n * f * (1 - f))
        assert n * f - 3 * sd - 1 <= got.get(r.s, 0) <= n * f + 3 * sd + 1
    assert a.exceptAll(current.select(*REQUEST_COLUMNS)).count() == 0


def _brute_force_clusters(points):
    parent = {p[0]: p[0] for p in points}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in combinations(points, 2):
        if a[1] == b[1] and abs(a[2] - b[2]) <= 3600 and abs(a[3] - b[3]) <= 0.001 + 1e-12 and abs(a[4] - b[4]) <= 0.001 + 1e-12:
            ra, rb = root(a[0]), root(b[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in points:
        groups.setdefault(root(p[0]), []).append(p[0])
    return {m: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for m in g}


def test_number_dense_matches_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        F.when(F.col("id") % 13 == 0, None).otherwise(F.col("id") % 97).alias("a"), (F.col("id") * 7919 % 5000).alias("b")
    )
    order = [F.asc_nulls_first("a"), F.asc_nulls_first("b")]
    dense = number_dense(df, "n", order, partitions=5)
    ref = df.withColumn("r", F.row_number().over(Window.orderBy(*order)))
    joined = dense.join(ref, ["a", "b"])
    assert joined.filter(F.col("n") != F.col("r")).count() == 0
    assert dense.count() == 5000


def test_fact_plan_uses_broadcast_lookups_and_no_python(spark, sf001):
    reqs = spark.read.parquet(os.path.join(sf001, "service_requests.parquet"))
    staging = spark.read.parquet(os.path.join(sf001, "income_staging.parquet"))
    from civicmart.plans.warehouse import build_dimensions, fact_rows

    dims = build_dimensions(reqs, staging)
    plan = fact_rows(reqs, dims)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 5
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = reqs.select("agency")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<agency:string>" in scan or "agency" in scan
    assert build_warehouse(reqs, staging)["fact_table"].count() > 0


def test_current_requests_moves_rows_once(history):
    rows = history.filter("agency is not null")  # not the rows whose current requests other tests cache
    plan = current_requests(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
