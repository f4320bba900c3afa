"""Operators that turn raw text into training data for language models.

This subpackage is separate from the banking jobs: nothing else in the library imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle kernels by value with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
