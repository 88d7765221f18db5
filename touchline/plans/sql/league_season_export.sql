-- one row per season of each league
SELECT s.id AS season_id, s.year, l.name, l.country, l.league_name
FROM league_list l, unnest(l.season) AS u(s)
