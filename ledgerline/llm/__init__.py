"""Preparation of training text for language models: scoring, de-duplication,
decontamination, filtering, mixing and sharding of whole document tables."""
