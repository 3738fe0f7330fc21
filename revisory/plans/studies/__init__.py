"""Analyses built on the history tables and marts: revisions, peers, trends and simple models."""
