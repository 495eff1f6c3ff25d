"""Preparing large text collections for language-model training, on Spark."""
