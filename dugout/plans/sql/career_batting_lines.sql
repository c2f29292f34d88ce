-- career_batting_lines: DuckDB statement of the result, over the input tables registered as views.
WITH bat_lines AS (
    SELECT playerID, G, AB, R, H, D, T, HR, RBI, BB, SO, SB, HBP, SF, SH, AB + BB + HBP + SF + SH AS PA,
           (round_even((H)::DOUBLE / nullif(AB, 0) * 1000, 0) / 1000 + 0.0) AS BA, (round_even((H + D + 2 * T + 3 * HR)::DOUBLE / nullif(AB, 0) * 1000, 0) / 1000 + 0.0) AS SLG
    FROM (
        SELECT playerID, coalesce(sum(G), 0)::BIGINT AS G, coalesce(sum(AB), 0)::BIGINT AS AB, coalesce(sum(R), 0)::BIGINT AS R, coalesce(sum(H), 0)::BIGINT AS H, coalesce(sum(doubles), 0)::BIGINT AS D, coalesce(sum(triples), 0)::BIGINT AS T, coalesce(sum(HR), 0)::BIGINT AS HR, coalesce(sum(RBI), 0)::BIGINT AS RBI, coalesce(sum(BB), 0)::BIGINT AS BB, coalesce(sum(SO), 0)::BIGINT AS SO, coalesce(sum(SB), 0)::BIGINT AS SB, coalesce(sum(HBP), 0)::BIGINT AS HBP, coalesce(sum(SF), 0)::BIGINT AS SF, coalesce(sum(SH), 0)::BIGINT AS SH
        FROM batting GROUP BY playerID
    )
)
SELECT * FROM bat_lines
