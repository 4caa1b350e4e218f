"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a string ``text``; other columns are ignored or
passed through, regardless of name. Null text is treated as empty. Unless an operator specifies
otherwise, words are delimited by ASCII whitespace.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import shopmirror

# Models are serialized with each task. Pickle the code they reference by value so executors
# don't need the library installed.
cloudpickle.register_pickle_by_value(shopmirror)
