"""Preparing text corpora for training language models: cleaning, deduplication, selection and token counts."""
