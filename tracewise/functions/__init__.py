"""Column expressions shared by batch and streaming jobs.

Every helper returns a native Spark ``Column``, so it stays inside
whole-stage code generation and needs no Python worker.
"""
