"""Prepare a corpus of documents for training language models. See README.md in this directory for an overview.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Nothing else in the library uses
this package, and only this package requires the optional ``tweetlens[llm]`` dependencies.
"""

import sys

from pyspark import cloudpickle

# Serialize task code with each job, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
