"""Operators that prepare a text corpus and its embeddings for training language models.

Documents are rows with a `doc_id` and a `text`; embeddings have a `vec_id` and an `embedding`.
Any other column is ignored or passed through. Columns added by an operator overwrite input
columns with the same name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
