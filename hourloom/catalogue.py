"""Signature-based discovery of the library's jobs and queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from hourloom.report import JobReport

_PACKAGES = (
    "hourloom.plans",
    "hourloom.analytics",
    "hourloom.models",
    "hourloom.streaming",
)


def _iter_public_functions() -> Iterator[tuple[Callable, list[str], type]]:
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in vars(
                importlib.import_module(module_info.name)
            ).items():
                is_defined_in_module = (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                )
                if is_defined_in_module and not name.startswith("_"):
                    signature = inspect.signature(function)
                    yield function, list(
                        signature.parameters
                    ), signature.return_annotation


def discover_jobs() -> dict[str, Callable[..., JobReport]]:
    """Map command names to the functions that take `spark` first and return a JobReport."""
    return {
        function.__name__.replace("_", "-"): function
        for function, parameters, return_type in _iter_public_functions()
        if parameters[:1] == ["spark"] and return_type is JobReport
    }


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Map query names to the functions that take `(spark, data_dir)` and return a DataFrame."""
    return {
        function.__name__: function
        for function, parameters, return_type in _iter_public_functions()
        if parameters[:2] == ["spark", "data_dir"] and return_type is DataFrame
    }
