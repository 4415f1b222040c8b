"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with `doc_id` and `text`. Unless documented otherwise:

- Null text is treated as empty, and texts are never truncated.
- Every row is a document, even if it is a duplicate or its `doc_id` is null or not unique.
- Extra columns do not affect the result, regardless of their names. When they are passed through,
  any column with the same name as an output column is overwritten.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors can run these modules without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
