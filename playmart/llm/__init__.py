"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, ``docs`` is a DataFrame with an integer ``doc_id`` and a string
``text``. Any other columns are ignored or passed through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so worker code ships with tasks and executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
