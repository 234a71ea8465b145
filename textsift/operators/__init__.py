"""Reusable DataFrame operators: parsing, segmentation, word lists, vectors, sketches."""
