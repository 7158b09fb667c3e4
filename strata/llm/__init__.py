"""Operators for preparing language-model training text: dedup, filters, mixing and encoding.

Functions that run in Python workers travel with their job by value, so executors need the
installed libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
