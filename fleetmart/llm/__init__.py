"""Operators that clean and prepare text corpora for training language models."""
