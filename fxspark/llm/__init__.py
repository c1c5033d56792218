"""Operators that prepare text, chat and embedding tables for training language models."""
