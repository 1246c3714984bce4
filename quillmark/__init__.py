"""quillmark: Spark-native jobs for telling human-written essays from machine-written ones.

The package turns raw essay deliveries, labels and supplied term vectors into clean
tables, text features, fitted classifiers, tuned decision thresholds, model
comparisons and shift diagnostics. Every operator is a DataFrame transformation, so
Catalyst plans the work and only model-sized state ever reaches the Spark driver.

Layout:
  sources/    table readers, writers and the shared output workspace
  functions/  reusable Column expressions (text, vectors, hashing, metrics)
  operators/  DataFrame -> DataFrame building blocks (cleaning, metrics, learners)
  plans/      runnable jobs over a folder of input tables
  streaming/  Structured Streaming upsert and scoring jobs
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Python functions that run inside tasks (grouped-map and batch functions) are
# shipped by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
