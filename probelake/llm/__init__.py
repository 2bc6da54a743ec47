"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless documented otherwise, null text is
treated as empty, null or duplicate ids are passed through, duplicate rows produce duplicate output,
empty input produces empty output, and added columns overwrite existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize the code by value with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
