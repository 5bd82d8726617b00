SELECT * FROM $feed_summary
