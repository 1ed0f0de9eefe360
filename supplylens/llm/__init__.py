"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation with a general DataFrame interface; ``jobs`` applies
them to the stored tables. Intermediate results that are read more than once are
checkpointed to the shared folder named by ``spark.checkpoint.dir``, so that a lost
executor costs a re-read and not a wrong or failed run.
"""
