"""Predefined reports and jobs that run on a snapshot directory (see ``sources.snapshot``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The snapshot is read-only; jobs
write to a new directory under the session's checkpoint directory. Where a result can be expressed
in plain SQL, a DuckDB reference query is defined next to the function and used to test it.
"""
