"""Command-line jobs that take input and output locations as arguments."""
