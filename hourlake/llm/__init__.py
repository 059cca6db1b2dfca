"""Prepare LLM training data from a text corpus: cleaning, deduplication, mixing and packing.

Operators select their input columns by name, such as ``doc_id`` and ``text``. Other columns are
ignored regardless of their names, or passed through by operators that return their input rows.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
