"""Card data loads, recommendation marts and deck analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize library code with each task so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
