"""Preparing text corpora for language-model training as Spark jobs.

Each module holds one operator over a table of documents and a thin ``*_job(spark,
tables_dir)`` that applies it to the whole ``documents`` table.
"""

import sys

from pyspark import cloudpickle

# Ship the functions that run in Python workers by value, so executors need only numpy,
# pandas and pyarrow, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
