"""Job discovery. A job is a public function in ``plans`` or ``streaming`` that takes ``(spark, data_dir, ...)``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from starhatch import plans, streaming

Job = Callable[..., DataFrame]

_JOB_PARAMETERS = ["spark", "data_dir"]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, obj in vars(import_module(module_info.name)).items():
                is_public_function = (
                    inspect.isfunction(obj)
                    and obj.__module__ == module_info.name
                    and not name.startswith("_")
                )
                if (
                    is_public_function
                    and list(inspect.signature(obj).parameters)[:2] == _JOB_PARAMETERS
                ):
                    jobs[name] = obj
    return jobs


def get_job_options(job: Job) -> dict[str, object]:
    """Return a job's parameters and their defaults, excluding ``spark`` and ``data_dir``."""
    parameters = inspect.signature(job).parameters
    return {
        name: parameter.default
        for name, parameter in parameters.items()
        if name not in _JOB_PARAMETERS
    }
