"""Ratings tables and reports on reviews and businesses."""
