"""Corpus preparation for LLM training: scoring, scrubbing, deduplication, source mixing and sequence packing.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors only need dependencies such as NumPy and Arrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
