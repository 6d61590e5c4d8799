"""Look up jobs, and the reference SQL that defines their expected results, by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

from touchline import plans, streaming

Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Discover all public batch and streaming functions that take ``(spark, data_dir)``."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_member = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                if is_public_member and list(inspect.signature(function).parameters)[
                    1:2
                ] == ["data_dir"]:
                    registry[name] = function
    return dict(sorted(registry.items()))


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    return name in _find_sql_files()


def sql(name: str) -> str:
    """Load the DuckDB query in ``<name>.sql``, expanding each ``${ref}`` from ``<ref>.sql``."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: sql(ref) for ref in template.get_identifiers()}
    )
