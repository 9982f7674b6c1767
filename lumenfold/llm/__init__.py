"""Operations for preparing language-model training data: filtering, scoring, deduplication, mixing, packing."""
