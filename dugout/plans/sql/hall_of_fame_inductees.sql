-- hall_of_fame_inductees: DuckDB statement of the result, over the input tables registered as views.
SELECT playerID, count(*) AS times FROM hall_of_fame WHERE inducted = 'Y' AND category = 'Player' GROUP BY playerID
