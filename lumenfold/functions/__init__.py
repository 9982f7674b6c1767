"""lumenfold functions."""
