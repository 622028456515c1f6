"""Training-data operators for language models: filtering, deduplication, mixing, formatting, packing and search.

Each module holds one operator as a ``DataFrame -> DataFrame`` function and a job ``(spark, data_dir) -> DataFrame``
that applies it to a whole table. Nothing else in the library imports this subpackage.
"""
