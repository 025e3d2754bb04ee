"""Operators for preparing text corpora: cleaning, de-duplication, sharding, tokenising."""
