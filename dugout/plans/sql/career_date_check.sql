WITH span AS (
  SELECT playerID, min(yearID) AS firstYear, max(yearID) AS lastYear
  FROM (SELECT playerID, yearID FROM batting UNION ALL SELECT playerID, yearID FROM pitching) GROUP BY playerID
), d AS (
  SELECT playerID,
         min(CASE WHEN regexp_full_match(debut, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(debut AS DATE) END) AS debut,
         max(CASE WHEN regexp_full_match(finalGame, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(finalGame AS DATE) END) AS finalGame
  FROM debuts GROUP BY playerID
)
SELECT playerID, firstYear, lastYear, debut, finalGame, firstYear - year(debut) AS first_gap, lastYear - year(finalGame) AS last_gap,
       CASE WHEN firstYear IS NOT NULL AND lastYear IS NOT NULL AND debut IS NOT NULL AND finalGame IS NOT NULL
            THEN (firstYear <= 1950 AND lastYear >= 1920) <> (year(debut) <= 1950 AND year(finalGame) >= 1920) END AS era_differs
FROM span FULL JOIN d USING (playerID)
