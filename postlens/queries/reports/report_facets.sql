SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY value)::INT AS place,
       min(date) AS first_date, max(date) AS last_date
FROM scored_posts UNPIVOT (value FOR facet IN (source, brand, sentiment)) GROUP BY facet, value
UNION ALL SELECT 'all', '', 1, min(date), max(date) FROM scored_posts
