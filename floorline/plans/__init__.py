"""End-to-end jobs.

Each job has a DataFrame-level function and a ``run_*`` function of ``(spark, root)`` that reads
the raw tables from ``root``, supplies the default parameters and writes its side outputs under
the session's work folder.
"""
