"""Operators that prepare text for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the ``documents`` and ``conversations`` tables of a folder.  Texts are
handled whole.  Vocabulary files are read from paths given by the caller, on
the session's driver and, where a docstring says so, on every worker.
"""
