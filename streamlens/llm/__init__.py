"""Preparing text, pages, chats and embeddings for training language models."""
