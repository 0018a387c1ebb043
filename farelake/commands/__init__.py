"""CLI commands. Each one opens its inputs and calls a job."""
