"""sensorscope: cleaning and exploratory analysis of sensor time series on Apache Spark.

The package turns raw sensor exports (decoded workbook rows, CSV text lines, untimed
plant exports) into typed, time-repaired tables and computes the numbers behind the
usual exploratory charts: per-variable profiles, histograms, kernel densities, weekly
box statistics, Pearson and nearest-neighbour mutual-information matrices, and simple
soft-sensor fits.  Every job is a Spark DataFrame plan; Python runs only inside
Arrow-batched tasks where Spark has no built-in operator.

Layout:
  functions/  Column-level expressions (parsing, timestamps, noise, digamma).
  operators/  DataFrame -> DataFrame building blocks (profiles, ordinals, boxes, ...).
  sources/    Readers for the raw inputs and writers for results.
  plans/      End-to-end jobs, each a function of (spark, source_dir).
  streaming/  Structured Streaming and incremental versions of the jobs.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship this package's functions inside the tasks that use them, so executors run
    # the Arrow UDFs without the package being installed there.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
