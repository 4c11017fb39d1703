"""Discovery of named queries and the DuckDB reference SQL that cross-checks them."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import (
    customers,
    ingest,
    kpis,
    lifecycle,
    models,
    products,
    star,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = files("ordermill.plans") / "sql"


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            ingest,
            star,
            kpis,
            customers,
            products,
            lifecycle,
            streams,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_reference_sql() -> dict[str, str]:
    """Load the SQL, over views of the data directory, for each query with an exact equivalent."""
    scripts = (
        script for script in _SQL_FOLDER.iterdir() if script.name.endswith(".sql")
    )
    return {
        script.name.removesuffix(".sql"): expand_sql(script.read_text())
        for script in scripts
    }


def expand_sql(sql: str) -> str:
    """Recursively replace each ``{{name}}`` with the contents of ``sql/shared/<name>.sql``."""

    def load_fragment(match: re.Match) -> str:
        return expand_sql(
            (_SQL_FOLDER / "shared" / f"{match[1]}.sql").read_text().strip()
        )

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, sql)
