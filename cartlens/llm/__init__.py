"""Training-data operators: formatting, deduplication, packing, counting, archives, filters and language models."""
