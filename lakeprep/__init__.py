"""lakeprep: a small indicator data lake built as Spark jobs.

Raw country-by-year indicator exports arrive as wide CSV files, stored one
row per line.  The package turns them into typed long tables, stages each
file in its dataset folder, registers catalog tables, runs saved SQL, loads
a relational database, publishes static pages and keeps current values up
to date in batch and in Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
