"""Prepare a text corpus for training language models: filter, deduplicate, mix, shard and encode.

Operators take and return DataFrames. Those that add columns overwrite input columns of the same
name and preserve all others. Texts are never split or truncated, so a task needs memory for about
25 times the size of its longest text. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
