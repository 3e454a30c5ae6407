"""Preparation of text corpora for language-model training: scoring, filtering, deduplication, tokenization."""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Python tasks travel with the task: executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
