"""Making Python helpers available to executors.

Functions used inside pandas UDFs are pickled by value, so executors run them
without importing this package: no zip has to be shipped with the job and a
driver started from any directory works.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
