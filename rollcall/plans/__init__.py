"""Batch jobs, grouped by subject area.

A job is a function ``job(spark, source, settings=DEFAULT_SETTINGS, ...)`` that returns a DataFrame.
``source`` is a directory of Parquet tables or any :class:`rollcall.sources.connectors.Source`.
Jobs that write output take a ``folder``, which defaults to scratch space, and return
the output read back from storage.
"""
