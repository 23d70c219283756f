"""Operators that prepare text for LLM training. The rest of the library does not depend on them.

A *document* has a ``doc_id`` and a ``text``; see ``corpus.prepare_documents`` for cleaning rules.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
