"""Operators for preparing language-model training text: web archives, near
duplicates, language, toxicity, leaked benchmarks, source mixing, chat
examples, language-model scores and token files."""
