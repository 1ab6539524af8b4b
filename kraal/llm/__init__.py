"""Preparing text, vectors and web pages for language-model training, as Spark jobs."""
