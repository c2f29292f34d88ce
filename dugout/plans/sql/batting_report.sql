SELECT CASE WHEN grouping(lgID, teamID, yearID) = 7 THEN 'all' ELSE concat_ws('+',
         CASE WHEN grouping(lgID) = 0 THEN 'lgID' END, CASE WHEN grouping(teamID) = 0 THEN 'teamID' END,
         CASE WHEN grouping(yearID) = 0 THEN 'yearID' END) END AS level,
       lgID, teamID, yearID, count(DISTINCT playerID) AS players,
       coalesce(sum(AB), 0)::BIGINT AS AB, coalesce(sum(R), 0)::BIGINT AS R, coalesce(sum(H), 0)::BIGINT AS H, coalesce(sum(HR), 0)::BIGINT AS HR,
       CASE WHEN coalesce(sum(AB), 0) <> 0 THEN round_even(coalesce(sum(H), 0)::DOUBLE / sum(AB) * 1000, 0) / 1000 END AS BA
FROM batting
GROUP BY CUBE (lgID, teamID, yearID)
