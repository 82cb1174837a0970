"""Training corpus curation: filtering, deduplication, decontamination, formatting, archiving and packing."""
