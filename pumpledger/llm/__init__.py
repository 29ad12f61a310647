"""Operators that turn a text corpus into training data for language models.

Inputs need ``doc_id`` and ``text`` columns. Extra columns never cause name collisions: reports
omit them and filters pass them through. See ``README.md`` in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
