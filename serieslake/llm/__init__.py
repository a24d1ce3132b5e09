"""Operators that prepare text, vectors and pages for language-model training."""
