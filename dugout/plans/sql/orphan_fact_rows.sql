-- orphan_fact_rows: DuckDB statement of the result, over the input tables registered as views.
WITH known AS (SELECT DISTINCT playerID FROM people),
facts AS (
    SELECT 'batting' AS source, playerID FROM batting UNION ALL SELECT 'pitching', playerID FROM pitching
    UNION ALL SELECT 'fielding', playerID FROM fielding UNION ALL SELECT 'awards_players', playerID FROM awards_players
    UNION ALL SELECT 'allstar_full', playerID FROM allstar_full UNION ALL SELECT 'hall_of_fame', playerID FROM hall_of_fame
)
SELECT source, playerID, count(*) AS rows FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.playerID = f.playerID) GROUP BY ALL
