"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. Its task code is pickled by value, so
executors need its third-party dependencies but not the library itself.
"""

from pyspark import cloudpickle

import panelwise

cloudpickle.register_pickle_by_value(panelwise)
