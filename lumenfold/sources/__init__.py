"""lumenfold sources."""
