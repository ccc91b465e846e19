"""Training-text operators: language, quality and toxicity scoring, duplicates, decontamination, mixing and output."""
