"""Behavioural event analytics for PySpark, in batch and streaming modes.

An *event frame* is a DataFrame with an ``epoch_s`` column (event time in seconds since 1970,
UTC) and, where order matters, a ``seq`` column (arrival order, used to break event-time ties).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task-side Python helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
