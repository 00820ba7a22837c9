"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with `doc_id` and `text`. Operators read only the columns they document, so extra
columns may have any name. Operators that need intermediate tables take a `Scratch`, which
must stay open until their result has been read.

Task code is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
