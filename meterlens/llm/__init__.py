"""Operators for preparing language-model training text: quality, language, duplicates,
contamination, tokens, chat format, page text and shards.  Nothing else in the library imports this."""
