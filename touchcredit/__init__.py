"""touchcredit: multi-touch marketing attribution on Apache Spark.

From tables of website sessions, session costs and orders it builds each
order's customer journey, shares the order's credit among the journey's
sessions (with a built-in three-phase model or a scorer you supply), and
reports cost, credited orders, credited revenue, cost per order and return on
ad spend per channel and day, in batch or incrementally with Structured
Streaming.
"""

__version__ = "0.1.0"
