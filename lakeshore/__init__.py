"""lakeshore: a Spark-native order lakehouse.

Raw (bronze) order rows are validated against a declarative rule suite,
cleaned into silver rows and reshaped into a hash-keyed star schema (gold),
with deterministic synthetic data and defect injection to test it all.
Every step is a lazy DataFrame operator built from Spark's own expressions.
"""

__version__ = "0.1.1"
