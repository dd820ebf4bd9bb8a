"""Column expressions that use only Spark's built-in functions.

A ``str`` argument is a SQL column name. The most widely used expressions are written as SQL strings,
which need a single JVM call, whereas each Column operator needs several.
"""
