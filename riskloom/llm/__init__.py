"""Operators that turn a table of documents into training data for language models.

All operators take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently. Null
text is treated as empty. Null ids are passed through like any other id. Other columns are never read,
regardless of name. Texts are never truncated, and empty input produces empty output. Each operator
documents how it handles ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
