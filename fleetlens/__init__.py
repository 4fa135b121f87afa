"""Spark jobs that inventory, audit and plan a server fleet.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` reads and writes them,
and ``plans`` and ``streaming`` compose these into batch and streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
