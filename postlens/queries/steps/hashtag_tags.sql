FROM token_tags WHERE tag = 'TAG_HASHTAG'
