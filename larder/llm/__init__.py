"""Operators that prepare text for language-model training.

Every operator takes a DataFrame and returns a DataFrame.  Documents are rows with an
integer ``doc_id`` and a ``text``; words are runs of characters other than ASCII white
space.  The work inside a task is vectorised over Arrow buffers; what has to meet across
tasks is exchanged by Spark, packed into binary columns (``exchange``).
"""
