"""Operators for preparing text corpora for training, each runnable on its own."""
