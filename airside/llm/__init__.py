"""Prepare text corpora and their embeddings for language model training.

Each operator has its own module and works on any DataFrame that contains the specified columns.
``queries`` applies them to the tables in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
