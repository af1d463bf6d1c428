"""Preparing text corpora for language-model training: de-duplication, filters,
scoring, mixing and packing, each as a Spark job over a table of documents."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run in tasks travel with their code, so that executors need no copy
# of this package.
register_pickle_by_value(sys.modules[__name__])
