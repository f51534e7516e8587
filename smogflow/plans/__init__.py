"""Jobs: each reads landed tables and returns (or writes) one result.

Every public job takes ``(spark, base)`` where ``base`` is the folder holding
the landed tables, and returns a DataFrame.  The building blocks take and
return DataFrames, so they serve batch tables and streams alike.
"""
