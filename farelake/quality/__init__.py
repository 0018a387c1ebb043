"""Validation rules, declarative constraints and column profiles."""
