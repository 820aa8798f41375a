"""Readers: catalog tables, landed CSV lines, fetched documents and providers."""
