"""Spark jobs for supervised, preference and reward fine-tuning of language models."""

__version__ = "0.1.0"
