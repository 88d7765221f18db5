-- clubs of each player over time
SELECT id AS player_id, club_team_id, min(ending_year) AS first_year, max(ending_year) AS last_year,
       count(DISTINCT competition_id) AS seasons
FROM player_docs GROUP BY id, club_team_id
