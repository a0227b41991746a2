"""Preparing text for training language models: cleaning, matching, sharding and encoding."""
