"""Preparing text corpora for language-model training: filtering, near-duplicate
removal, personal data, source mixing, packing and text classifiers."""
