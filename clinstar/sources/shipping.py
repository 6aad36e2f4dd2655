"""Make task-side Python functions runnable on executors without installing the package.

Functions handed to ``mapInPandas`` / ``applyInPandas`` are normally pickled by
reference, which needs this package importable on every executor.  Pickling
their module by value ships the code with the task instead, so the library
works the same on a fresh cluster and in a local session.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_SHIPPED: set[str] = set()


def ship_by_value(module_name: str) -> None:
    if module_name in _SHIPPED:
        return
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
    _SHIPPED.add(module_name)
