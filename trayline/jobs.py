"""The register of jobs that the command line can run."""

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from typing import TypeVar

Job = TypeVar("Job", bound=Callable)

_JOBS: list[Callable] = []


def job(function: Job) -> Job:
    """Mark an entry point. It takes the session first; its other parameters become options."""
    _JOBS.append(function)
    return function


def _iter_modules(package: str) -> Iterator[str]:
    """The modules below a package, without those of sub-packages that have a command line of their own."""
    folder = importlib.import_module(package).__path__[0]
    for child in pkgutil.iter_modules([folder]):
        name = f"{package}.{child.name}"
        inside = [
            module.name for module in pkgutil.iter_modules([f"{folder}/{child.name}"])
        ]
        if "__main__" not in (child.name, *inside):
            yield from _iter_modules(name) if child.ispkg else [name]


def discover_jobs(package: str = "trayline") -> dict[str, Callable]:
    """Every job of a package's command line by name."""
    modules = {
        importlib.import_module(name).__name__ for name in _iter_modules(package)
    }
    return dict(
        sorted(
            (function.__name__, function)
            for function in _JOBS
            if function.__module__ in modules
        )
    )
