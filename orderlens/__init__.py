"""orderlens: Spark jobs for auditing marketplace deliveries, commerce dashboards,
late-delivery risk, food nutrition market gaps and service request logs.

Every job is a composition of DataFrame operations; see README.md for the map.
"""

__version__ = "0.1.0"
