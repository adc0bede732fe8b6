"""Operators that prepare text, web-page and vector tables as training data."""
