"""Operators that prepare text for training language models, built on Spark."""
