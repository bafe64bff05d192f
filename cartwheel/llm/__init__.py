"""Preparing text for language-model training: filters, joins, packing, scoring and archive formats."""
