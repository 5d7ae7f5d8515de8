"""Operators that prepare text for training language models: scoring,
near-duplicate removal, decontamination, secret scans, packing, token files,
vector search and chat formatting."""
