WITH m AS (
  SELECT playerID, teamID, yearID FROM batting WHERE teamID IS NOT NULL AND yearID IS NOT NULL
  UNION SELECT playerID, teamID, yearID FROM pitching WHERE teamID IS NOT NULL AND yearID IS NOT NULL
), runs AS (
  SELECT playerID, teamID, min(yearID) AS first_year, max(yearID) AS last_year, count(*) AS seasons
  FROM (SELECT *, yearID - row_number() OVER (PARTITION BY playerID, teamID ORDER BY yearID) AS run FROM m)
  GROUP BY playerID, teamID, run
), ends AS (
  SELECT e.teamID, e.last_year, count(t.yearID) AS n, arg_max({'name': t.name}, (t.yearID, t.line_no)) AS latest
  FROM (SELECT DISTINCT teamID, last_year FROM runs) e
  LEFT JOIN teams t ON t.teamID = e.teamID AND t.yearID <= e.last_year
  GROUP BY e.teamID, e.last_year
)
SELECT playerID, teamID, first_year, last_year, seasons,
       CASE WHEN n = 0 THEN teamID ELSE latest.name END AS team_name
FROM runs JOIN ends USING (teamID, last_year)
