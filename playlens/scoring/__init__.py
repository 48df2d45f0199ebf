"""Prepare input for a saved model and derive recommendations from its predictions."""
