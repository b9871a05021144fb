-- starts with _reconciled_categories.sql
,
notes AS (
  SELECT category, list_distinct(list_transform(regexp_extract_all(return_note, '[\p{L}\p{M}\p{Nd}]+'), lambda t: lower(t))) AS terms
  FROM recat WHERE return_note IS NOT NULL
),
words AS (SELECT category, unnest(terms) AS term FROM notes),
counted AS (SELECT category, term, count(*) AS returns FROM words GROUP BY ALL),
sizes AS (SELECT category, count(*) AS notes FROM notes GROUP BY category),
everywhere AS (SELECT term, count(*) / (SELECT count(*) FROM notes)::DOUBLE AS share FROM words GROUP BY term)
SELECT c.category, c.term, c.returns, c.returns / s.notes::DOUBLE AS share, c.returns / s.notes::DOUBLE / e.share AS lift
FROM counted c JOIN sizes s USING (category) JOIN everywhere e ON c.term = e.term
WHERE c.returns >= 3
