"""Evaluate models from logged scores or on the test split."""
