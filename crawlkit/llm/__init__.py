"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface and, as ``<name>_query``, the job that
applies it to the tables of a folder. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
