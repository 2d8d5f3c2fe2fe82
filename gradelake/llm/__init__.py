"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this subpackage. Unless documented otherwise, input
documents have an integer ``doc_id`` and a string ``text``, a *word* is a run of characters
other than ASCII whitespace, and an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
