"""Structured Streaming jobs on the ride, customer and driver topics."""
