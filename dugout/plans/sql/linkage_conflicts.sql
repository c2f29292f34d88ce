-- linkage_conflicts: DuckDB statement of the result, over the input tables registered as views.
-- The marker below stands for the statement of mlb_id_cascade, in parentheses.
WITH cascade AS /* statement of mlb_id_cascade */,
resolved AS (
    SELECT playerID, mlbID, tier FROM cascade WHERE mlbID IS NOT NULL
),
shared AS (
    SELECT mlbID, count(*) AS sharing FROM resolved GROUP BY mlbID HAVING count(*) >= 2
)
SELECT r.playerID, r.mlbID, r.tier, s.sharing FROM resolved r JOIN shared s USING (mlbID)
