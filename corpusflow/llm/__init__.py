"""Operators that prepare text for training language models: filter, de-duplicate, search, mix and pack.

Each module holds one operator that works on any DataFrame with the columns it
names; :mod:`corpusflow.llm.jobs` applies them to the tables of a folder.
Nothing else in the library depends on this subpackage.
"""
