"""riskspark: credit-risk and numeric analytics on Spark DataFrames.

The library is a set of plain functions that take and return DataFrames or
Columns.  ``sources`` reads and cleans the input tables, ``functions`` holds
column expressions, ``operators`` holds reusable distributed building blocks
(deduplication, sampling, metrics, histograms, quantiles, tree attributions,
curve fitting, boosting), ``plans`` composes them into the report and model
jobs, and ``streaming`` keeps the servicing reports current from a stream.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package travel to executors whole, so these need no copy of it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
