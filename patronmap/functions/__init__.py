"""Expression builders and array helpers shared by the operators.

Expression builders take and return Spark SQL strings, for `where`, `selectExpr` and `expr`. Strings are cheap to
compose, whereas every operator on a `Column` makes about a dozen calls into the JVM.
"""
