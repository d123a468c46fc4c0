-- The tokens of the loaded posts with all that the rules say about them.
FROM record_tokens JOIN word_outcomes USING (word, negated) WHERE feed = 'loaded'
