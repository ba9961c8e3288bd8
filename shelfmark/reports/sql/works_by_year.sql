SELECT publication_year, count(*) AS count
FROM works
GROUP BY publication_year
QUALIFY rank() OVER (ORDER BY publication_year DESC NULLS LAST) <= 20
