"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization and archiving.

Documents are rows with an integer ``doc_id`` and a string ``text``. Operators that add columns preserve the input
columns, overwriting any that have the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
