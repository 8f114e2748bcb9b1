"""Operators that prepare text for training language models: tokenizing, packing, sharding,
deduplication, decontamination, quality rules, toxicity and language identification."""
