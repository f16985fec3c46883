"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a DataFrame of documents or vectors;
:mod:`feedroute.llm.jobs` applies them to stored tables. Nothing else in the
library depends on this subpackage.
"""
