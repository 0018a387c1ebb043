"""Read, write and register tables."""
