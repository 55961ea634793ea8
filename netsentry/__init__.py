"""netsentry: network-security analytics on Spark.

Decodes Kafka-style message feeds of connection records (XDRs) and security
alerts, rolls traffic up per minute, detects port scans, normalises intrusion,
virus and web-firewall alerts, and keeps the stored counters current.  Every
operator is a ``DataFrame -> DataFrame`` transform built from Spark's own
functions, usable on batch tables and on Structured Streaming frames.
"""

__version__ = "0.1.0"
