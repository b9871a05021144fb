-- starts with _merged_feeds.sql
SELECT * FROM cur
