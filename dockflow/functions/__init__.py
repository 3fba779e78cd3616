"""Column expressions shared by batch and streaming jobs.

All of them are built from Spark's built-in functions, so they run inside the
JVM with whole-stage code generation and need no Python workers.
"""
