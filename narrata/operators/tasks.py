"""Shipping Python code to executors.

Functions that run inside Spark tasks (pandas batches for model calls) are
pickled by value together with this package, so executors need not have
the package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(*modules) -> None:
    """Pickle the package (and any given modules) by value in task closures."""
    cloudpickle.register_pickle_by_value(sys.modules["narrata"])
    for m in modules:
        cloudpickle.register_pickle_by_value(m)
