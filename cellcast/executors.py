"""Shipping executor-side Python with the job.

Modules whose functions run inside Python workers (``mapInPandas`` kernels)
register here, so their functions travel with the task by value.  Executors
then need only NumPy and pandas, not an installed copy of this library.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
