"""Builders for row-level, window and aggregate SQL expressions.

Each function takes column names or SQL expressions and returns a Spark SQL expression string, for use
in ``selectExpr``, ``F.expr`` or a ``Series``. An expression string reaches the JVM in one call,
whereas the equivalent tree of ``Column`` objects takes a dozen calls per node.
"""
