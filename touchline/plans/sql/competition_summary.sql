-- matches and goals per league-list season
WITH cur AS (
    SELECT * FROM match_docs
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY landed_at DESC, totalGoalCount DESC NULLS LAST,
            homeGoalCount DESC NULLS LAST, awayGoalCount DESC NULLS LAST, date_unix DESC NULLS LAST, status DESC NULLS LAST, attendance DESC NULLS LAST, team_a_xg DESC NULLS LAST, team_b_xg DESC NULLS LAST, homeID DESC NULLS LAST, awayID DESC NULLS LAST, competition_id DESC NULLS LAST, home_name DESC NULLS LAST, away_name DESC NULLS LAST, stadium_name DESC NULLS LAST, stadium_location DESC NULLS LAST,
            len(coalesce(team_a_goal_details, [])) DESC, len(coalesce(team_b_goal_details, [])) DESC) = 1
),
matches AS (
    SELECT id AS match_id, homeID AS homeid, home_name, homeGoalCount AS homegoalcount,
           awayID AS awayid, away_name, awayGoalCount AS awaygoalcount, competition_id,
           date_unix, totalGoalCount AS totalgoalcount, stadium_location, stadium_name,
           attendance, team_a_xg, team_b_xg, status,
           DATE '1970-01-01' + CAST(floor(date_unix / 86400) AS INTEGER) AS match_date
    FROM cur
),
seasons AS (
    SELECT s.id AS season_id, s.year, l.name
    FROM league_list l, unnest(l.season) AS u(s)
    WHERE s.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY l.name, l.country, l.league_name, s.year) = 1
)
SELECT s.season_id, s.name, s.year,
       count(m.match_id) AS matches,
       count(m.match_id) FILTER (WHERE m.status = 'complete') AS complete_matches,
       CAST(coalesce(sum(m.totalgoalcount) FILTER (WHERE m.status = 'complete'), 0) AS BIGINT) AS goals,
       CASE WHEN count(m.match_id) FILTER (WHERE m.status = 'complete') > 0
            THEN coalesce(sum(m.totalgoalcount) FILTER (WHERE m.status = 'complete'), 0)
                 / count(m.match_id) FILTER (WHERE m.status = 'complete') END AS avg_goals
FROM seasons s LEFT JOIN matches m ON m.competition_id = s.season_id
GROUP BY s.season_id, s.name, s.year
