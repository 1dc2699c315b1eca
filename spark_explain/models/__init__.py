"""Immutable fitted models that score DataFrames and Arrow batches."""
