WITH facts AS (
  SELECT playerID, yearID, G AS b, 0 AS p, 0 AS s FROM batting
  UNION ALL SELECT playerID, yearID, 0, G, GS FROM pitching
), sums AS (
  SELECT a.playerID, a.yearID, CAST(sum(coalesce(f.b, 0)) AS BIGINT) AS G_bat,
         CAST(sum(coalesce(f.p, 0)) AS BIGINT) AS G_pit, CAST(sum(coalesce(f.s, 0)) AS BIGINT) AS GS_pit
  FROM (SELECT DISTINCT playerID, yearID FROM facts) a
  JOIN facts f ON f.playerID = a.playerID AND (f.yearID IS NULL OR f.yearID <= a.yearID)
  GROUP BY ALL
), judged AS (
  SELECT *, CASE WHEN G_pit > 0 AND GS_pit >= 0.5 * G_pit AND GS_pit >= 100 THEN 'starter'
                 WHEN G_pit > 0 AND GS_pit < 0.5 * G_pit AND G_pit >= 300 THEN 'reliever'
                 WHEN G_bat >= 500 THEN 'position' END AS role FROM sums
), paired AS (
  SELECT *, lag(role) OVER (PARTITION BY playerID ORDER BY yearID NULLS FIRST) AS previous_role FROM judged
)
SELECT playerID, yearID, previous_role, role, G_bat, G_pit, GS_pit FROM paired WHERE role IS DISTINCT FROM previous_role
