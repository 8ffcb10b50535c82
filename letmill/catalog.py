"""Discover batch and streaming jobs and index them by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from letmill import plans, streaming

Job = Callable[..., DataFrame]


def _get_required_params(function: Callable) -> list[str]:
    return [
        name
        for name, param in inspect.signature(function).parameters.items()
        if param.default is param.empty
    ]


def batch_jobs() -> dict[str, Job]:
    """Return the public functions in `letmill.plans` subpackages that require exactly `spark` and `data_dir`."""
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    modules = [
        module
        for info in module_infos
        if (module := import_module(info.name)).__package__ != plans.__name__
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and name[0] != "_"
        and _get_required_params(function) == ["spark", "data_dir"]
    }


def streaming_jobs() -> dict[str, Job]:
    """Return the file-source streaming jobs, keyed by name."""
    return {name: getattr(streaming, name) for name in streaming.__all__}
