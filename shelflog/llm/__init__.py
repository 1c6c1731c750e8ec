"""Operators that turn raw pages and documents into training data for language models.

Each operator takes a DataFrame and returns it with result columns added. A result column
replaces any input column of the same name; all other columns pass through, regardless of
name. `shelflog.llm.jobs` applies the operators to the tables in a source directory.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
