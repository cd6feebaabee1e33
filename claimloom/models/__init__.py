"""Spark ML models for prediction, segmentation and explanation, trained on historical claims."""
