"""Ship the code of UDF-defining modules with the task, not by module name.

Python workers on executors need not have this package installed: functions
defined in a module registered here are pickled by value, so a job works the
same from a notebook, a test run or a submitted script.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
