"""Make the per-series kernels available to Python workers.

Grouped-map jobs send their Python functions to executor-side workers.  When
the package is not installed on the executors (a notebook, a job submitted
from a checkout), the kernel modules are pickled by value with the function,
so workers never need to import them.
"""

from __future__ import annotations

import importlib

from pyspark import cloudpickle

KERNEL_MODULES = [
    "laborlake.operators.timeseries_math",
    "laborlake.operators.sarima_math",
    "laborlake.operators.diagnostics",
    "laborlake.operators.forecast",
    "laborlake.sources.workbooks",
]

_done = False


def ship_kernels() -> None:
    global _done
    if _done:
        return
    for name in KERNEL_MODULES:
        try:
            cloudpickle.register_pickle_by_value(importlib.import_module(name))
        except ImportError:
            continue
    _done = True
