"""Ready-to-run queries: each takes a session and an input folder and returns a DataFrame.

Queries that write tables create a new warehouse under ``spark.checkpoint.dir`` and read their
results back from it. To persist a warehouse between runs, use the CLI or call the jobs in
:mod:`tillhouse.warehouse` and :mod:`tillhouse.streaming` with your own folder.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = pkgutil.iter_modules(__path__, f"{__name__}.")
    module_names = [module.name for module in modules if not module.ispkg]
    return {
        name: query
        for module in map(import_module, module_names)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
