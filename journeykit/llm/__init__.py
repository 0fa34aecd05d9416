"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of documents with ``doc_id`` (long) and ``text``, plus ``lang`` and
``source`` where documented. No other columns are read, so extra columns may have any name. Null
text is treated as empty, texts are always processed in full, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
