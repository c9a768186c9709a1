"""A parallel, paged reader of the city's open-data REST service (Socrata-style API).

`CivicRequestsSource` is a Python data source. One input partition covers one half-open
creation-time sub-slice of [start, end); each executor pages through its slice with
`$where`, `$order`, `$limit` and `$offset` until a short page, so no row count is capped
and no row passes through the Spark driver. An application token, if given, is sent as a
header. HTTP errors raise.

Register it with `spark.dataSource.register(CivicRequestsSource)` and read with
`spark.read.format("civic_requests").option(...).load()`; options: base_url, dataset,
start, end, slices (default 8), page_size (default 10000), timeout (seconds, default 150),
token. A `file://` base_url reads JSON-lines files partitioned by creation day under
`<base>/<dataset>/` instead, which lets the reader run without a network (the slice filter,
order and paging are then applied by the reader itself).
"""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import urllib.parse
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from civicmart.schemas import RECORD_SCHEMA, REQUEST_COLUMNS

_TS = "%Y-%m-%dT%H:%M:%S"


class SlicePartition(InputPartition):
    def __init__(self, lo: str, hi: str):
        super().__init__((lo, hi))
        self.lo = lo
        self.hi = hi


def split_slices(start: str, end: str, slices: int) -> list[tuple[str, str]]:
    """[start, end) cut into `slices` half-open sub-slices of whole seconds."""
    a = dt.datetime.strptime(start[:19], _TS)
    b = dt.datetime.strptime(end[:19], _TS)
    total = int((b - a).total_seconds())
    if total <= 0:
        return []
    n = max(1, min(slices, total))
    bounds = [a + dt.timedelta(seconds=total * i // n) for i in range(n + 1)]
    return [(bounds[i].strftime(_TS), bounds[i + 1].strftime(_TS)) for i in range(n)]


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _to_row(rec: dict) -> tuple:
    extra = {k: json.dumps(v, separators=(",", ":"), ensure_ascii=False) for k, v in rec.items() if k not in REQUEST_COLUMNS}
    return tuple(_as_text(rec.get(c)) for c in REQUEST_COLUMNS) + (extra,)


class _HttpPager:
    def __init__(self, options: dict):
        self.base = options["base_url"].rstrip("/")
        self.dataset = options["dataset"]
        self.page_size = int(options.get("page_size", 10000))
        self.timeout = float(options.get("timeout", 150))
        self.token = options.get("token")

    def pages(self, lo: str, hi: str):
        where = f"created_date >= '{lo}' AND created_date < '{hi}'"
        offset = 0
        while True:
            query = urllib.parse.urlencode(
                {"$where": where, "$order": "created_date,unique_key", "$limit": self.page_size, "$offset": offset}
            )
            req = urllib.request.Request(f"{self.base}/resource/{self.dataset}.json?{query}")
            if self.token:
                req.add_header("X-App-Token", self.token)
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                page = json.loads(resp.read().decode("utf-8"))
            yield page
            if len(page) < self.page_size:
                return
            offset += self.page_size


class _FilePager(_HttpPager):
    """Answers the same slice queries from JSON-lines files laid out as
    `<base>/<dataset>/day=YYYY-MM-DD/*.json`, reading only the days its slice touches.

    Days are answered one after the other, and a day is held as text until its pages are due."""

    def pages(self, lo: str, hi: str):
        folder = os.path.join(urllib.parse.urlparse(self.base).path, self.dataset)
        for sub in sorted(os.listdir(folder)):
            day = sub[4:] if sub.startswith("day=") else None
            if day is None or not (lo[:10] <= day <= hi[:10]):
                continue
            held = []
            for name in sorted(os.listdir(os.path.join(folder, sub))):
                if not name.endswith(".json"):
                    continue
                with open(os.path.join(folder, sub, name), encoding="utf-8") as f:
                    for line in f:
                        r = json.loads(line)
                        if lo <= (r.get("created_date") or "")[:19] < hi:
                            held.append((r.get("created_date") or "", r.get("unique_key") or "", line))
            held.sort(key=lambda r: r[:2])
            for i in range(0, len(held), self.page_size):
                yield [json.loads(line) for _, _, line in held[i : i + self.page_size]]


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        slices = split_slices(self.options["start"], self.options["end"], int(self.options.get("slices", 8)))
        return [SlicePartition(lo, hi) for lo, hi in slices]

    def read(self, partition: SlicePartition):
        pager_cls = _FilePager if self.options["base_url"].startswith("file:") else _HttpPager
        for page in pager_cls(self.options).pages(partition.lo, partition.hi):
            for rec in page:
                if isinstance(rec, dict):
                    yield _to_row(rec)


class CivicRequestsSource(DataSource):
    @classmethod
    def name(cls):
        return "civic_requests"

    def schema(self):
        return RECORD_SCHEMA

    def reader(self, schema):
        return _Reader(dict(self.options))


def fetch_requests_api(spark: SparkSession, base_url: str, dataset: str, start: str, end: str,
                       slices: int = 8, page_size: int = 10000, token: str | None = None,
                       timeout: float = 150) -> DataFrame:
    """Requests created in [start, end), fetched in `slices` parallel paged sub-slices."""
    # Ship this module's classes by value, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(CivicRequestsSource)
    reader = (spark.read.format("civic_requests").option("base_url", base_url).option("dataset", dataset)
              .option("start", start).option("end", end).option("slices", slices)
              .option("page_size", page_size).option("timeout", timeout))
    if token:
        reader = reader.option("token", token)
    return reader.load()
