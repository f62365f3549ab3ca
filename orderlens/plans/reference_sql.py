"""DuckDB SQL stating what some reports return, used to test them.

Each ``<name>.sql`` file beside the plan modules computes the report of the same
name over the raw tables registered as views under their table names. ``{audit_orders}``
stands for the common table expressions in ``shared/audit_orders.sql``.
"""

from __future__ import annotations

import glob
import os

HERE = os.path.dirname(__file__)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def reference_sql() -> dict[str, str]:
    shared = _read(os.path.join(HERE, "shared", "audit_orders.sql"))
    paths = sorted(glob.glob(os.path.join(HERE, "*.sql")))
    return {os.path.splitext(os.path.basename(path))[0]: _read(path).replace("{audit_orders}", shared) for path in paths}
