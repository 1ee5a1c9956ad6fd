"""Preparation of text corpora for training language models, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
