-- Row counts of the four catalog tables.
SELECT (SELECT count(*) FROM card_set) AS sets, (SELECT count(*) FROM card) AS cards,
       (SELECT count(*) FROM card_printing) AS printings, (SELECT count(*) FROM price_point) AS price_points
