-- uses: clean_subscribers
-- Notes with each word, against all notes.
WITH notes AS (
    SELECT coalesce(churn = 'Yes', false) AS gone, list_distinct(regexp_extract_all(lower(agent_notes), '[\p{L}\p{M}]+')) AS words
    FROM clean_subscribers WHERE agent_notes IS NOT NULL
), total AS (
    SELECT count(*) FILTER (WHERE gone) AS n1, count(*) FILTER (WHERE NOT gone) AS n0 FROM notes
), counts AS (
    SELECT word, count(*) FILTER (WHERE gone) AS churned_notes, count(*) FILTER (WHERE NOT gone) AS other_notes
    FROM (SELECT gone, unnest(words) AS word FROM notes) GROUP BY word
), drawn AS (
    SELECT *, churned_notes + 100 * (churned_notes + other_notes) / (n1 + n0) AS a1, other_notes + 100 * (churned_notes + other_notes) / (n1 + n0) AS a0
    FROM counts, total
)
SELECT word, churned_notes, other_notes, (a1 / (n1 + 100)) / (a0 / (n0 + 100)) AS lift,
    (a1 / (n1 + 100)) / (a0 / (n0 + 100)) * exp(-1.96 * sqrt(1 / a1 + 1 / a0)) AS lift_low
FROM drawn
