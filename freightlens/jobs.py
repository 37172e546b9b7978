"""Job registry: discovers every ``run_<job>`` function in the library and its reference SQL, if any."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame

from freightlens import plans, streaming

_JOB_PREFIX = "run_"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions keyed by name. Each takes a SparkSession and the input table directory."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if name.startswith(_JOB_PREFIX):
                    jobs[name.removeprefix(_JOB_PREFIX)] = func
    return dict(sorted(jobs.items()))


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every ``.sql`` file in the job packages, keyed by name."""
    directories = [
        resources.files(streaming),
        *(entry for entry in resources.files(plans).iterdir() if entry.is_dir()),
    ]
    files = (
        entry
        for directory in directories
        for entry in directory.iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in files
    }


def build_reference_sql(name: str) -> str:
    """Build a single DuckDB query that independently computes a job's result from the input tables.

    Dependencies declared on a file's ``-- uses:`` line are included as CTEs.
    """
    ctes = ",\n".join(
        f"{dep} AS (\n{sql_files()[dep]})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{sql_files()[name]})"
        if ctes
        else sql_files()[name]
    )


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )
