"""Operators that prepare a text corpus for training language models.

Each module contains one operator or shared helpers; ``queries`` applies them to the corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
