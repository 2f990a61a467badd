"""Column expressions as Spark SQL strings for ``selectExpr`` and ``where``. All of them run in the JVM."""
