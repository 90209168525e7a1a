"""Readers and writers of the marketplace exports."""
