SELECT word, occurrences FROM lemma_vocabulary
