"""Predefined jobs: functions that take a SparkSession and a directory of input tables and return the result.

Jobs that write take a `store_path`; without one they use a temporary store that lasts until the application exits.
The `sql` directory has DuckDB reference queries for most jobs, and the tests check that the results match.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from matchweave.plans import checks, feeds, identities, learning, loads, prices, reports
