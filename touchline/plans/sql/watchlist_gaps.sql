-- watched ids with no landed record
WITH t AS (SELECT DISTINCT teamID AS id FROM team_watchlist WHERE teamID IS NOT NULL),
p AS (SELECT DISTINCT player_id AS id FROM player_watchlist WHERE player_id IS NOT NULL)
SELECT 'team' AS entity, id FROM t WHERE id NOT IN (SELECT id FROM team_docs WHERE id IS NOT NULL)
UNION ALL
SELECT 'player', id FROM p WHERE id NOT IN (SELECT id FROM player_docs WHERE id IS NOT NULL)
