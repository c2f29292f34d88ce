-- allstar_counts: DuckDB statement of the result, over the input tables registered as views.
SELECT playerID, count(DISTINCT yearID) AS allStars FROM allstar_full GROUP BY playerID
