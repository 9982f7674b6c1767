"""lumenfold operators."""
