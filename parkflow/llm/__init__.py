"""Preparation of text corpora for language-model training: cleaning, near-copies, mixing, packing and scoring."""
