"""dataward: data-protection analytics on Apache Spark.

Turns exported audit activity, a sensitive-content inventory, count ledgers,
a classifier risk register and a user directory into a deduplicated,
risk-scored star warehouse, flat lookup tables and report-ready aggregates,
all expressed as DataFrame plans so Catalyst and AQE choose the physical
strategy.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
