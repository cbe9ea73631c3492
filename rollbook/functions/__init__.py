"""Row-level rules: levels, ages, codes, grade labels and strict parsing.

Each rule is a Spark SQL expression string. It can therefore be used in ``selectExpr``, ``where``,
``F.expr`` and ``spark.sql``, can be declared before a session exists, and is sent to the JVM in a
single call regardless of how many branches it has.
"""
