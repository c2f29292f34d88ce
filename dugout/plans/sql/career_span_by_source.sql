-- career_span_by_source: DuckDB statement of the result, over the input tables registered as views.
WITH years AS (
    SELECT playerID, yearID, true AS bat FROM batting UNION ALL SELECT playerID, yearID, false FROM pitching
),
sides AS (
    SELECT playerID,
           min(yearID) FILTER (WHERE bat) AS bat_first, max(yearID) FILTER (WHERE bat) AS bat_last,
           min(yearID) FILTER (WHERE NOT bat) AS pit_first, max(yearID) FILTER (WHERE NOT bat) AS pit_last
    FROM years GROUP BY playerID
),
spans AS (
    SELECT *, least(bat_first, pit_first) AS firstYear, greatest(bat_last, pit_last) AS lastYear FROM sides
)
SELECT playerID, bat_first, bat_last, pit_first, pit_last, firstYear, lastYear,
       CASE WHEN firstYear IS NULL THEN NULL
            WHEN bat_first IS NOT DISTINCT FROM firstYear AND pit_first IS NOT DISTINCT FROM firstYear THEN 'both'
            WHEN bat_first IS NOT DISTINCT FROM firstYear THEN 'batting' ELSE 'pitching' END AS first_from,
       CASE WHEN lastYear IS NULL THEN NULL
            WHEN bat_last IS NOT DISTINCT FROM lastYear AND pit_last IS NOT DISTINCT FROM lastYear THEN 'both'
            WHEN bat_last IS NOT DISTINCT FROM lastYear THEN 'batting' ELSE 'pitching' END AS last_from
FROM spans
