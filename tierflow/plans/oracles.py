"""Reference SQL for the warehouse's queries, stated in DuckDB's dialect over the raw tables
registered as views under their names (``crm_cust_info``, ``extract_lines``, ...).

``sql/_layers.sql`` defines the silver and gold relations as common table expressions; each
``sql/<query>.sql`` file holds the final statement of the query of that name, and may add CTEs
of its own by starting with ``WITH``. The test suite compares every Spark job with the SQL
of the same name. Queries without a single exact answer (approximate sketches) have no file.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "_layers.sql"


def _sql_folder():
    return resources.files("tierflow.plans") / "sql"


def _compose(prelude: str, body: str) -> str:
    stripped = body.lstrip()
    if stripped[:4].upper() == "WITH":
        return f"{prelude.rstrip()},\n{stripped[4:].lstrip()}"
    return f"{prelude.rstrip()}\n{stripped}"


def oracle_queries() -> dict[str, str]:
    """Query name -> complete SQL text, for every query file shipped with the package."""
    folder = _sql_folder()
    prelude = (folder / PRELUDE).read_text()
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = _compose(prelude, entry.read_text())
    return out
