"""billbook: recurring billing and revenue analytics on Spark.

Every operator is a function from DataFrames to DataFrames built from native
Spark expressions, so Catalyst plans the scans, joins and aggregations and the
same code runs on a laptop or on a large cluster.

Sub-packages:

* ``sources``   - declared schemas and readers for the billing tables and request logs
* ``functions`` - column expressions for billing arithmetic, plus distributed helpers
* ``operators`` - reports, ledgers, billing rules and bulk state transitions
* ``plans``     - composite jobs: dashboards, the daily billing run, loading and writing
* ``streaming`` - Structured Streaming intake of request logs
"""

from billbook.session import configure_session

__all__ = ["configure_session"]
