-- The curated status timeline (row order aside).
SELECT * FROM curated_status
