"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Those that return documents
preserve all other columns, unless an output column has the same name. Intermediate tables are
written to shared storage, so losing an executor only requires rerunning its in-flight tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
