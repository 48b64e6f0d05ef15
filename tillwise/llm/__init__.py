"""Operators that turn crawled pages and raw documents into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``; pages are rows with a ``page_id``, a ``url``
and ``html``. A word is a sequence of characters other than ASCII whitespace. Operators that add
columns overwrite input columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
