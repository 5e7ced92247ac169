"""Entry points that run jobs on a data folder: each function takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new folder under the session's
``spark.checkpoint.dir``. The ``sql`` folder holds reference queries in plain DuckDB SQL, written for clarity
rather than speed, that the tests compare results against.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_plain_sql(name: str) -> bool:
    """Return whether ``sql/<name>.sql`` exists."""
    return _sql_file(name).is_file()


def load_plain_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, a query over views of the input tables, expanding each ``${other}`` to a subquery."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"({load_plain_sql(match[1])})",
        _sql_file(name).read_text(),
    )


def _sql_file(name: str):
    return files(__name__) / "sql" / f"{name}.sql"
