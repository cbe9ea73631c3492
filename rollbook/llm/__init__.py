"""Operators that turn web pages, archives, email and raw text into training data.

Nothing else in the library depends on this package. Operators that add columns keep every input
row and column, and an added column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
