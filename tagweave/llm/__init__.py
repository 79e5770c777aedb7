"""Preparation of language-model training data: cleaning, de-duplication, packing, tokenising, archiving."""
