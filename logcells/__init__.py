"""Load event logs into a wide-column table of cells with Spark, and report on both."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors don't need
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
