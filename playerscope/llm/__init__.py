"""Preparation of text corpora for language-model training: filtering,
extraction, deduplication, decontamination, tokenisation and sharding."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel to the executors with the task, so this
# package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
