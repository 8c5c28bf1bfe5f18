"""Operators that prepare text corpora for training language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with
its own parameters; :mod:`streamwright.llm.queries` applies them to a folder
of tables.  Intermediate tables go to the shared folder that
``spark.checkpoint.dir`` names.
"""
