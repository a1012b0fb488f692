"""towerlens: vacant-site analytics for a tower portfolio, as Spark DataFrame operators.

From site and lease exports it works out which sites have no active or planned tenant
and since when, enriches them with open deals, carrier demand, decommission projects,
operating costs and nearby high-rent towers, and reports what changed between runs.
"""

__version__ = "0.1.0"
