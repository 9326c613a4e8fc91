"""Tokenisation with public vocabularies: encoding, decoding, token counts and fertility metrics."""
