"""Operators that prepare text for language-model training: dedup, packing, tokens, archives, toxicity."""
