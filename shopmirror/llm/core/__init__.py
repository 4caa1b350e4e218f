"""Shared operator utilities for text batches, words, shards, fitting and connected components."""
