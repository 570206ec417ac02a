"""Named queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that can be expressed in SQL have a ``.sql`` file of the same name in their package; see
:mod:`stayledger.plans.cross_check`.
"""
