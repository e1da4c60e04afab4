"""Prepare text corpora for language model training.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text``; mixing and sharding
also read ``source``. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with a null or duplicate ``doc_id`` are processed normally, and null ids sort last in ties;
- empty input produces an empty result with the usual schema;
- other input columns never affect the result, whatever their names. Operators named ``with_...``
  overwrite existing columns with the same name as their output, and filters preserve the schema.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors need only the third-party libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
