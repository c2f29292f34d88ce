-- season_batting_lines: DuckDB statement of the result, over the input tables registered as views.
SELECT playerID, yearID, coalesce(sum(G), 0)::BIGINT AS G, coalesce(sum(AB), 0)::BIGINT AS AB,
       coalesce(sum(H), 0)::BIGINT AS H, coalesce(sum(HR), 0)::BIGINT AS HR, coalesce(sum(BB), 0)::BIGINT AS BB,
       (round_even((coalesce(sum(H), 0))::DOUBLE / nullif(coalesce(sum(AB), 0), 0) * 1000, 0) / 1000 + 0.0) AS BA
FROM batting WHERE yearID IS NOT NULL GROUP BY playerID, yearID
