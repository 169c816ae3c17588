"""Runnable jobs and reports over a folder of stored tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` and returns the result DataFrame; jobs that write also
take, or derive below the session's checkpoint folder, their output locations.
"""
