"""Column expressions: text normalisation, flags and ordering helpers, all JVM-side."""
