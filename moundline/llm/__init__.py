"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. Documents are rows with a bigint ``doc_id`` and a
``text`` column; each operator documents any other input columns and how it handles edge cases.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
