"""Operators that prepare web text and conversations for language-model training."""
