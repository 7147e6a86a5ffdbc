"""Plain-SQL statements of what the jobs return.

Beside the modules of ``spokewise.plans``, ``spokewise.sources`` and
``spokewise.streaming`` lie ``NAME.sql`` files: standard SQL over the tables
``fact_sales``, ``dim_customer_info``, ``dim_product_info`` and
``csv_lines`` that states, without any of the scaling techniques the jobs
use, what the job of the same name returns. The test suite runs them in
DuckDB and compares. Jobs whose result is approximate, or has free-form
parts, have none. ``{{NAME}}`` in a statement stands for another one.
"""

from __future__ import annotations

import re
from importlib import resources

PACKAGES = ("spokewise.plans", "spokewise.sources", "spokewise.streaming")


def _files():
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                yield entry.name[:-4], entry


def reference_sql_names() -> list[str]:
    return sorted(name for name, _ in _files())


def reference_sql(name: str) -> str:
    for found, entry in _files():
        if found == name:
            return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m[1]), entry.read_text())
    raise KeyError(name)
