WITH people_keys AS (
  SELECT n.playerID, coalesce(lower(trim(n.fullName, ' ' || chr(9) || chr(160))), '') AS name_key,
         regexp_replace(lower(n.playerID), '[^a-z0-9]', '', 'g') AS stripped
  FROM (/* statement of player_full_names */) n
), player_keys AS (
  SELECT *, left(regexp_replace(stripped, '[0-9]', '', 'g'), 6)
            || right(regexp_replace(stripped, '[a-z]', '', 'g'), 2) AS truncated FROM people_keys
), first_rows AS (
  SELECT playerID, arg_min(struct_pack(born := birthYear), line_no).born AS born FROM people GROUP BY 1
), players AS (SELECT * FROM player_keys JOIN first_rows USING (playerID)
), ages AS (
  SELECT player_ID, year_ID - age AS born FROM war_bat UNION ALL SELECT player_ID, year_ID - age FROM war_pit
), foreigners AS (
  SELECT k.*, b.born FROM (/* statement of foreign_id_keys */) k
  JOIN (SELECT player_ID, min(born) AS born FROM ages GROUP BY 1) b USING (player_ID)
), id_links AS (
  SELECT p.playerID, f.player_ID AS foreign_ID FROM players p JOIN foreigners f ON p.playerID = f.player_ID
), name_pairs AS (
  SELECT p.playerID, f.player_ID AS foreign_ID FROM players p JOIN foreigners f
    ON p.name_key = f.name_key AND p.name_key <> '' AND abs(p.born - f.born) <= 1
  WHERE p.playerID NOT IN (SELECT playerID FROM id_links) AND f.player_ID NOT IN (SELECT foreign_ID FROM id_links)
), name_links AS (
  SELECT * FROM name_pairs
  WHERE playerID IN (SELECT playerID FROM name_pairs GROUP BY 1 HAVING count(*) = 1)
    AND foreign_ID IN (SELECT foreign_ID FROM name_pairs GROUP BY 1 HAVING count(*) = 1)
), earlier AS (SELECT * FROM id_links UNION ALL SELECT * FROM name_links
), key_pairs AS (
  SELECT p.playerID, f.player_ID AS foreign_ID FROM players p JOIN foreigners f
    ON p.truncated = f.truncated AND p.truncated <> '' AND abs(p.born - f.born) <= 1
  WHERE p.playerID NOT IN (SELECT playerID FROM earlier) AND f.player_ID NOT IN (SELECT foreign_ID FROM earlier)
), key_links AS (
  SELECT * FROM key_pairs
  WHERE playerID IN (SELECT playerID FROM key_pairs GROUP BY 1 HAVING count(*) = 1)
    AND foreign_ID IN (SELECT foreign_ID FROM key_pairs GROUP BY 1 HAVING count(*) = 1)
)
SELECT playerID, foreign_ID, 'id' AS tier FROM id_links
UNION ALL SELECT playerID, foreign_ID, 'name' FROM name_links
UNION ALL SELECT playerID, foreign_ID, 'key' FROM key_links
