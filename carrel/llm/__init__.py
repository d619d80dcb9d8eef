"""Prepare text corpora for language-model training: labelling, filtering, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value, so executors need its dependencies installed but not Carrel itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
