"""Prepare text corpora for language model training.

Operators read the ``doc_id`` and ``text`` columns of a DataFrame. Unless documented otherwise:

- Reports have one row per input row, including duplicates and null ids. They contain only
  ``doc_id`` and the operator's output columns, which avoids column name collisions.
- Filters and rewrites preserve the input columns.
- Null text is treated as empty, texts are never truncated, and empty input gives empty output.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
