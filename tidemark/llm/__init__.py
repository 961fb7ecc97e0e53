"""Operators for preparing language-model training text.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
stored tables.  Text work runs in Arrow batches with numpy; anything that
relates documents to each other goes through Spark shuffles of bounded rows.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them; workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
