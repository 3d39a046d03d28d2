"""Preparing text corpora for language-model training: mixing, packing, near-duplicate
removal, quality and language scoring, URL filtering, pseudonyms and vector search."""

import sys

from pyspark import cloudpickle

# Tasks carry the functions they run, so that executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
