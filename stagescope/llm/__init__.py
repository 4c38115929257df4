"""Text preprocessing for LLM training: filtering, deduplication, mixing, packing and storage.

This subpackage is standalone: it uses the library's shared helpers, and no other part of the library depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
