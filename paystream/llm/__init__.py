"""Preparation of text corpora for language-model training: deduplication, scoring, scans, audits and tokens."""
