"""Operators for preparing text corpora: duplicates, token counts, packing, quality."""
