-- position_qualifiers: DuckDB statement of the result, over the input tables registered as views.
SELECT playerID, coalesce(sum(G), 0)::BIGINT AS G FROM batting GROUP BY playerID HAVING coalesce(sum(G), 0) >= 500
