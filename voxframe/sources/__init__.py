"""Readers and writers for corpus tables, vocabularies, audio and metrics."""
