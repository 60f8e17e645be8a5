"""Preparing a text corpus for language-model training: filters, near-duplicates, mixing, formatting.

Every operator takes DataFrames and returns one. Beside each stand its ``run_*(spark, root)``
runners over a folder of tables (``documents``, ``labels``, ``pages``, ``benchmark``,
``conversations``).
"""
