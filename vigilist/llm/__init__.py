"""Text preprocessing for LLM training: extraction, filtering, deduplication, mixing and tokenization.

The operators are DataFrame transformations that share these conventions:

* Documents have an integer ``doc_id`` and a string ``text``, both nullable. Rows that match on both
  columns are duplicates of one document and get the same result.
* A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return. Null text has no words.
* Other columns pass through regardless of name, unless an output column of the same name overwrites them.
* Empty input produces empty output.
* Intermediate results are checkpointed to ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
