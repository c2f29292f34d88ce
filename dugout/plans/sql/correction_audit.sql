-- correction_audit: DuckDB statement of the result, over the input tables registered as views.
WITH bat_g AS (SELECT playerID, coalesce(sum(G), 0) AS Gb FROM batting GROUP BY playerID),
pit_g AS (SELECT playerID, coalesce(sum(G), 0) AS Gp, coalesce(sum(GS), 0) AS GSp FROM pitching GROUP BY playerID),
pitcher_role AS (
    SELECT playerID,
           CASE WHEN Gp > 0 AND GSp >= 0.5 * Gp AND GSp >= 100 THEN 'starter'
                WHEN Gp > 0 AND GSp < 0.5 * Gp AND Gp >= 300 THEN 'reliever' END AS prole
    FROM pit_g
),
pool AS (
    SELECT playerID, coalesce(p.prole, CASE WHEN b.Gb >= 500 THEN 'position' END) AS role
    FROM bat_g b FULL OUTER JOIN pitcher_role p USING (playerID)
    WHERE coalesce(p.prole, CASE WHEN b.Gb >= 500 THEN 'position' END) IS NOT NULL
),
lists(target, key) AS (VALUES ('mlbID', 'quorvad01'), ('mlbID', 'nobody01'), ('WAR', 'quorvad01'), ('WAR', 'nobody01'),
                              ('variant', 'quorvad01'), ('variant', 'nobody01'))
SELECT target, key, EXISTS (SELECT 1 FROM pool p WHERE p.playerID = l.key) AS applied FROM lists l
