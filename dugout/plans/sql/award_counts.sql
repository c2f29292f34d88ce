-- award_counts: DuckDB statement of the result, over the input tables registered as views.
SELECT playerID, count(*) FILTER (WHERE awardID = 'Most Valuable Player') AS mvp,
       count(*) FILTER (WHERE awardID = 'Cy Young Award') AS cy, count(*) FILTER (WHERE awardID = 'Rookie of the Year') AS roy
FROM awards_players GROUP BY playerID
