"""Ship this package's worker-side code with each task.

Functions that run in Python workers (file readers, lookup jobs, executor
logging) are pickled by value, so executors need not have the package
installed or on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
