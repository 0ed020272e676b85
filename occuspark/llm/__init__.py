"""Operators that turn crawled text into training data, and the queries built on them."""
