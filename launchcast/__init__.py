"""Launchcast: forecast a planned game's reception from a game store's raw feeds."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run in tasks by value, so executors don't need the package installed.
# Aliases defined with a `type` statement cannot be pickled by value, so these functions' annotations must avoid them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
