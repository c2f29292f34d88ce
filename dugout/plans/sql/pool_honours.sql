-- pool_honours: DuckDB statement of the result, over the input tables registered as views.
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
a AS (SELECT playerID, count(DISTINCT yearID) AS allStars FROM allstar_full GROUP BY playerID),
w AS (SELECT playerID, count(*) FILTER (WHERE awardID = 'Most Valuable Player') AS mvp,
             count(*) FILTER (WHERE awardID = 'Cy Young Award') AS cy, count(*) FILTER (WHERE awardID = 'Rookie of the Year') AS roy
      FROM awards_players GROUP BY playerID),
h AS (SELECT DISTINCT playerID FROM hall_of_fame WHERE inducted = 'Y' AND category = 'Player')
SELECT p.playerID, coalesce(a.allStars, 0) AS allStars, coalesce(w.mvp, 0) AS mvp, coalesce(w.cy, 0) AS cy,
       coalesce(w.roy, 0) AS roy, h.playerID IS NOT NULL AS hof
FROM pool p LEFT JOIN a USING (playerID) LEFT JOIN w USING (playerID) LEFT JOIN h ON h.playerID = p.playerID
