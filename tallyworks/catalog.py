"""Discover named queries and load the DuckDB reference SQL that the tests compare them against."""

import importlib
import inspect
import itertools
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_FOLDER = Path(__file__).parent
_QUERY_PACKAGES = ("plans", "jobs", "streaming")


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the query functions with signature ``(spark, data_dir)`` and return them keyed by name."""
    queries = {}
    module_iters = (
        pkgutil.walk_packages([str(_PACKAGE_FOLDER / pkg)], f"{__package__}.{pkg}.")
        for pkg in _QUERY_PACKAGES
    )
    for module in itertools.chain(*module_iters):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            is_named_query = name.startswith(
                ("log_", "census_", "stream_", "approx_", "learn_")
            )
            if is_named_query and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return dict(sorted(queries.items()))


def load_duckdb_sql(name: str) -> str:
    """Load the packaged ``NAME.sql`` with its includes expanded, ready to run against views of the input tables."""
    (path,) = _PACKAGE_FOLDER.rglob(f"{name}.sql")
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``{{NAME}}`` placeholder with the contents of ``NAME.sql`` as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_duckdb_sql(match[1])})", sql
    )
