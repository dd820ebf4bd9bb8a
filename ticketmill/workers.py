"""Serialization support for the few functions that run in Python workers."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, instead of importing them on workers.

    Executors then do not need this package installed. These functions may use their own module and
    installed libraries, but must not depend on other modules in this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
