"""lumenfold plans."""
