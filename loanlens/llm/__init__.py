"""LLM training data preparation: filtering, near-duplicate removal, PII redaction, tokenization and packing.

Document operators take a DataFrame with a ``text`` column and add their results as columns, overwriting any with the
same name. Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Duplicate rows each get
their own result, and empty input produces empty output. Nothing else in loanlens depends on this package.
"""
