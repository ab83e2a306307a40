"""Operators that prepare text for training language models: quality and
toxicity scoring, duplicate removal, benchmark decontamination, language
identification, main-text extraction, sharding and tokenisation. Each module
holds one operator; they read plain DataFrames and share no state."""
