"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each `<job>.sql` file in this folder is one statement over the input tables registered as
views under their own names (service_requests, request_batches, income_pages,
income_staging).
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL, one entry per .sql file beside the plan modules."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
