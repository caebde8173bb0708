"""honeylake: web-security log analytics on Spark.

Reads raw HTTP request, firewall and honeytoken incident records, removes
excluded addresses and duplicate deliveries, enriches them with countries,
user-agent labels and a consensus threat score from IP and network feeds,
and answers traffic, firewall and investigation questions over the result.
Every operator is a DataFrame -> DataFrame function built from Spark's own
functions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
