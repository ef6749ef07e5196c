"""Column-level functions: each takes and returns a ``Column`` built from
native Spark expressions, so it runs inside whole-stage code generation and
works the same on batch and streaming DataFrames."""
