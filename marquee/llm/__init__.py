"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them to the tables of
a folder and ``corpus_pipeline.py`` at the top of the repository chains them into one run.
"""
