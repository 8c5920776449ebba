"""Operators that turn a raw corpus into training data for language models.

They filter, deduplicate, redact, mix and tokenize documents, and search their embeddings. Nothing
else in the library depends on this package.
"""

from pyspark import cloudpickle

from stargauge.llm import kernels

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)
