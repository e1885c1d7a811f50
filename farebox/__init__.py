"""farebox: load delivered taxi-trip CSV files into typed trip tables and report on them with Spark.

Sub-packages: ``functions`` (column expressions), ``sources`` (landing folder and
tables), ``operators`` (DataFrame steps), ``sinks`` (writers), ``plans`` (whole
jobs and reports), ``streaming`` (incremental and continuous jobs). ``cli``
runs the jobs from the command line.
"""

__version__ = "0.1.0"
