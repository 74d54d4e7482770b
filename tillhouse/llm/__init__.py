"""Text corpus preprocessing for language-model training."""
