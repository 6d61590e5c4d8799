"""Match analytics on Spark: from stored web pages to features, models and forecasts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so executors do not need the package installed. Task code must use only
# plain (uncached) functions and classes, and return only built-in, NumPy or Arrow values.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
