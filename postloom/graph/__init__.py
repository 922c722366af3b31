"""Iterative graph algorithms on the post and author graphs."""
