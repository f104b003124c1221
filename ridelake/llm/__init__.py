"""Text corpus preparation for LLM training: filtering, deduplication, scanning and packing."""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
