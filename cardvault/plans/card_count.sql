-- The number of card rows.
SELECT count(*) AS total FROM card
