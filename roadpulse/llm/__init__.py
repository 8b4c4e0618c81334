"""Operators of a training-data pipeline over tables of documents, web pages and embeddings."""
