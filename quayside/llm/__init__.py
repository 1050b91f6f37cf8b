"""Text preprocessing for language models: deduplication, scanning, classification, decontamination and tokenization.

A documents table has an integer ``doc_id`` and a string ``text``. Operators read only these columns, so extra
columns may have any name. The ``drop_...`` operators return the retained rows with all their columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
