"""Text corpus preparation for language model training: cleaning, mixing and tokenization."""
