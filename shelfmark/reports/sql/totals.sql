SELECT (SELECT count(*) FROM works) AS works, (SELECT count(*) FROM authors) AS authors
