"""Load, aggregate and export for-hire trips."""
