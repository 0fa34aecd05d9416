"""Column expressions for cleaning text, parsing dates and rounding ratios. All run in the JVM."""
