"""Preparing text corpora for language-model training: cleaning, scoring, de-duplicating, mixing, encoding."""
