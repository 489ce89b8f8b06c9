"""Operators that turn a raw web corpus into training data for language models.

A *document* is a row with ``doc_id`` and ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, including duplicates and null ids, and empty input gives empty output;
- other columns pass through unchanged, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
