"""Build model input features from data available before launch."""
