"""Preparation of text corpora for language models; every operator is a Spark job."""
