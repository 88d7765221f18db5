-- season records of watched players
WITH w AS (SELECT DISTINCT player_id FROM player_watchlist)
SELECT id, known_as, club_team_id, competition_id, ending_year, last_match_timestamp
FROM player_docs WHERE id IN (SELECT player_id FROM w)
