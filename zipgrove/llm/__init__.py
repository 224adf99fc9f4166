"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions unless documented otherwise:

- Null text is treated as an empty string, and empty input produces an empty result.
- Only the specified columns are read, so extra columns may have any name.
- Ids are integers. Operators that compare rows ignore those with a null id and deduplicate by id,
  keeping the row with the greatest value.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
