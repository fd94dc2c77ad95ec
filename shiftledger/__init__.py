"""Time-and-attendance data on Spark: load clock and audit exports, consolidate them and report on them."""

__version__ = "0.1.0"
