"""Text operators that turn a table of documents into model training data."""
