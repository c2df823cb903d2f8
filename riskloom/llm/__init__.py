"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with `doc_id` and `text` columns. Unless its docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with a null `doc_id` cannot be identified, so they are dropped and do not affect other results;
- rows with the same `doc_id` are treated as one document and produce one result;
- other columns are ignored, regardless of their names;
- empty input returns an empty DataFrame with the usual output schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
