-- The review table as delivered.
SELECT * FROM reviews
