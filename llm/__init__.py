"""Training-data operators: tokenizing, scanning, scoring, matching and deduplicating text corpora."""
