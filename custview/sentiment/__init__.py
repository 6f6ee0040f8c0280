"""Sentiment labelling for feedback: pluggable scorers and hosted model utilities."""
