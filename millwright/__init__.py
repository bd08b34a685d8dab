"""Manufacturing ERP analytics on Spark.

Reports over attendance, overtime, payroll, the ledger, production time and
warehouse moves, written as DataFrame transformations so that Catalyst plans
them and the work spreads over a cluster.  ``millwright.plans`` holds the
reports, ``millwright.operators`` the reusable operators they are built from,
``millwright.functions`` column helpers, ``millwright.sources`` table access
and loaders, and ``millwright.streaming`` the Structured Streaming jobs.
"""

__version__ = "0.1.0"
