"""Column builders: derived values and masking policies, all JVM-side expressions."""
