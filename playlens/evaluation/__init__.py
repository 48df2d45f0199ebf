"""Model evaluation: prediction quality, confidence and stability."""
