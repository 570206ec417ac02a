"""Column expressions for business rules and text formats. This package performs no I/O."""
