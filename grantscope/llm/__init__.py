"""Operators that prepare text corpora for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Per-document operators return a Column, so
they can filter a DataFrame without a shuffle and leave its other columns untouched. Operators that
compare documents select the columns they need first, so other column names cannot conflict.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
