SELECT * EXCLUDE (feed) FROM record_signals WHERE feed = 'loaded'
