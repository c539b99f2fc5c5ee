"""Operators that turn a large text corpus into training data for language models.

Nothing else in the library imports this subpackage. Its operators take a DataFrame with an integer
``doc_id`` and a string ``text``. They ignore other columns unless documented otherwise, so extra
input columns cannot collide with their internal column names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
