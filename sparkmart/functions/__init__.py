"""Row-level expression helpers, written as Spark SQL fragments.

Fragments work in both DataFrame code and SQL routines, and a wide projection takes a single JVM
call instead of one call per operator.
"""
