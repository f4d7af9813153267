"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables of a folder.  Python functions that run inside
tasks are shipped with the job, so executors need only the common packages
(numpy, pandas, pyarrow, tokenizers).
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
