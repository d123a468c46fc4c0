FROM token_tags WHERE tag IN ('TAG_SLANG_POS', 'TAG_SLANG_NEG')
