"""Row-level functions that take and return Spark SQL expression strings.

A full mapping has thousands of expression nodes. Strings need one JVM call per column, whereas
``Column`` objects need dozens of calls per node. ``sql.to_aliased_columns`` converts the strings
to columns, and any DataFrame method that takes SQL accepts them directly.
"""
