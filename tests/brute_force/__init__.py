"""Plain Python reference implementations that compute each job's expected output one row or event at a time.

They share no logic with the library and favour simplicity over performance.
"""

import importlib
import pkgutil

from tests.brute_force.terms import EXPECTED, load_tables

__all__ = ["EXPECTED", "load_tables"]

# Each module registers its jobs in EXPECTED on import.
for module in pkgutil.iter_modules(__path__, f"{__name__}."):
    importlib.import_module(module.name)
