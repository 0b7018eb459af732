"""Brute-force reference implementations that compute expected job output in plain Python, independently of the library."""
