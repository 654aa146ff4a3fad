"""Row-level and aggregate column expressions that run natively in the JVM."""
