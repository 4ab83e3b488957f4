"""Job discovery and the reference SQL that defines each job's expected output."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from pkgutil import iter_modules

from pyspark.sql import DataFrame

JOB_PACKAGES = ("ordertide.plans", "ordertide.streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in ``JOB_PACKAGES`` whose first parameters are ``(spark, data_dir)``, by name."""
    jobs = {}
    for package in map(import_module, JOB_PACKAGES):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if function.__module__ == module_info.name and parameters[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def load_reference_sql(name: str) -> str | None:
    """Return the DuckDB query that computes a job's result from the input tables, or None if it has none.

    Queries are stored in each job package's ``sql`` directory. A ``-- uses: a, b`` line declares
    dependencies on other query files, which are prepended as common table expressions.
    """
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in JOB_PACKAGES
        for file in resources.files(package).joinpath("sql").iterdir()
    }
    if name not in queries:
        return None

    def resolve_dependencies(query_name: str) -> list[str]:
        direct_deps = re.findall(
            r"\w+", "".join(re.findall(r"(?m)^-- uses:(.*)$", queries[query_name]))
        )
        return [
            *(
                upstream
                for dep in direct_deps
                for upstream in resolve_dependencies(dep)
            ),
            query_name,
        ]

    ctes = ",\n".join(
        f"{cte} AS (\n{queries[cte]})"
        for cte in dict.fromkeys(resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
