"""Preparing large text corpora for training language models: filtering,
deduplication, decontamination, sanitising, scoring and tokenizing."""
