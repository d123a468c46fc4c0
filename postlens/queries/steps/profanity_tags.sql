FROM token_tags WHERE tag = 'TAG_PROFANITY'
