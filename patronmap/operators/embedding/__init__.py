"""Operators that embed customer features in two dimensions: decision forests, nearest neighbours and layout."""
