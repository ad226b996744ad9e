"""Prepare a text corpus for training a language model: filter, deduplicate, anonymise and pack.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as empty, and empty input produces empty output.
- A document is identified by its (id, text) pair. Duplicate rows count as one document, and each
  row receives that document's result.
- When keeping the first occurrence, documents are ordered by id (nulls first), then by text hash.
- Other columns pass through regardless of name, unless they collide with a documented output
  column, which overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
