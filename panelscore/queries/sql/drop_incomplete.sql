-- Ratings without a null.
SELECT * FROM ratings WHERE COLUMNS(*) IS NOT NULL
