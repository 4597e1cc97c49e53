"""Training-data operators: filtering, deduplication, search, mixing and tokenisation of text corpora."""
