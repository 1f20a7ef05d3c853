"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator with a general interface; ``queries`` applies
them to a folder of snapshots.
"""
