"""Whole jobs and reports: the load, audits, outputs and the ``(spark, data_dir)`` report entry points."""
