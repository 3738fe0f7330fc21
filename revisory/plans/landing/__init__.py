"""Ingestion of downloaded archives into immutable batch folders, and audits of those folders."""
