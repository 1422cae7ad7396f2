"""Operators that turn raw documents into a training corpus for language models.

Documents are rows with `doc_id` and `text` columns. Operators that add columns overwrite any input
column with the same name and pass all other columns through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
