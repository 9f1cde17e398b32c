"""Column expressions composed of Spark built-ins. Like the built-ins, they accept columns or names.

Each step of building an expression is a JVM call. Columns are immutable and session-independent,
so commonly used expressions are built once and cached throughout the library.
"""
