"""Operators that prepare text for language-model training, over plain document tables."""
