"""Operators for preparing text corpora: dedup, joins, classifiers, search, mixing and sharding."""
