"""Readers and writers for landing files, archives, CSV, extracts and warehouse tables."""

import sys

from pyspark import cloudpickle

# All executor-side Python code lives in this package. Pickling it by value ships it with each
# task, so executors need only PySpark and PyArrow and never run a stale copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
