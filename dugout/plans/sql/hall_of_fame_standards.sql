WITH seasons AS (
  SELECT source, player_ID, year_ID, sum(coalesce(CAST(WAR AS DECIMAL(30, 12)), 0)) AS value
  FROM (SELECT 'bat' AS source, player_ID, year_ID, WAR FROM war_bat
        UNION ALL SELECT 'pit', player_ID, year_ID, WAR FROM war_pit) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, player_ID ORDER BY value DESC) AS nth FROM seasons
), totals AS (
  SELECT source, player_ID AS foreign_ID, CAST(sum(value) AS DOUBLE) AS career,
         CAST(sum(value) FILTER (nth <= 7) AS DOUBLE) AS peak,
         CAST(sum(value) + sum(value) FILTER (nth <= 7) AS DOUBLE) / 2 AS score
  FROM ranked GROUP BY ALL
), players AS (
  SELECT q.playerID, q.role, p.primaryPos AS position, t.career, t.peak, t.score,
         q.playerID IN (SELECT playerID FROM (/* statement of hall_of_fame_inductees */)) AS hof
  FROM (/* statement of qualified_pool */) q
  LEFT JOIN (/* statement of pool_positions */) p ON p.playerID = q.playerID
  LEFT JOIN (/* statement of player_crosswalk */) x ON x.playerID = q.playerID
  LEFT JOIN totals t ON t.foreign_ID = x.foreign_ID AND t.source = CASE WHEN q.role = 'position' THEN 'bat' ELSE 'pit' END
), standards AS (SELECT position, avg(score) AS standard FROM players WHERE hof GROUP BY 1)
SELECT playerID, role, position, career, peak, score, standard, hof FROM players LEFT JOIN standards USING (position)
