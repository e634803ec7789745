"""Test helpers: table builders and brute-force Python reference implementations of the jobs."""
