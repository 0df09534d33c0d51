"""Preparation of text corpora for language-model training.

Every module takes and returns Spark DataFrames; ``jobs.py`` applies each
operator with its production settings to the tables of one folder.
"""

import sys

from pyspark import cloudpickle

# Executors may not have this package installed: send its functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
