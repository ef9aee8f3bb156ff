"""gridledger: daily generator-outage analytics on Apache Spark.

Loads a paged JSON outage feed into a deduplicated raw table, checks and
normalises it into facility, generator and outage tables, and answers
generator- and facility-level dashboard queries, all as DataFrame operators.
"""

__version__ = "0.1.0"
