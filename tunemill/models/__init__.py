"""Tokenizers, language models and helpers for applying them to DataFrame rows."""
