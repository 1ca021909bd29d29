"""Text corpus preparation for language model training.

Covers the pipeline from web archives to packed sequences: page archiving and extraction, toxicity
and quality filtering, near-duplicate detection, embedding search, data mixing, packing and
sharding. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the batch kernels with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
