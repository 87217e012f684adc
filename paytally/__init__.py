"""Payment reporting on Spark.

Builds and maintains daily, weekly and monthly summaries of incoming payments
(invoices) and payout attempts, per-card summaries, payer-frequency buckets and
the audits around them, all as Spark DataFrame jobs.
"""

__all__ = ["Settings", "DEFAULTS"]

from paytally.config import DEFAULTS, Settings
