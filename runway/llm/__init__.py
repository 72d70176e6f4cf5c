"""Operators that turn raw web text into training data: quality, duplicates, leaks, secrets, archives and token files."""
