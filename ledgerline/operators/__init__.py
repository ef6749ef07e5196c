"""DataFrame operators: each takes and returns a DataFrame built from native
expressions. Operators on records work on batch and streaming input alike."""
