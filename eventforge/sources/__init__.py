"""Readers for the pipeline's inputs, in batch and as streams."""
