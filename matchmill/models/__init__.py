"""Ratings, predictions, clusters and recommendations learned from the stored tables."""
