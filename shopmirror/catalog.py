"""Job discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from shopmirror import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the job packages' public functions that are callable as ``job(spark, source)``."""
    jobs = {}
    for package in (plans, streaming):
        for info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(import_module(info.name)).items()
            jobs |= {
                name: member for name, member in members if _is_job(member, info.name)
            }
    return jobs


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of ``job`` with its default parameters, if one exists."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def _is_job(obj: object, module: str) -> bool:
    if (
        not inspect.isfunction(obj)
        or obj.__module__ != module
        or obj.__name__.startswith("_")
    ):
        return False
    return inspect.getfullargspec(obj).args == ["spark", "source"]
