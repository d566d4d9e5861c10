"""Ingest, prepare and forecast keyed time series on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few NumPy routines used in tasks are serialized with the task, and
# this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
