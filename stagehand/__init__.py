"""stagehand: validated batch loading and auditing of relational order data on Spark.

Raw exports are staged as text, cleaned and typed into a core layer under declared
rules, and published all together or not at all. Reports over both layers find what
did not load and why. Everything is expressed with the DataFrame API so Catalyst and
adaptive execution plan the work.
"""

__version__ = "0.1.0"
