"""A weather-station warehouse on Spark: ingestion, cleaning, loading, validation and climate analysis."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
