"""Operators for preparing text corpora as language-model training data.

Each module holds one operator with a DataFrame-in, DataFrame-out interface;
:mod:`marquee.llm.jobs` applies them to a folder of tables.  Words are runs of
bytes other than space and the control characters 9 to 13, throughout.
"""
