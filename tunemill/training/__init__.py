"""Supervised, preference and reward-based model training, implemented with joins and aggregations."""
