"""Domain-independent column expressions and skew-safe DataFrame utilities."""
