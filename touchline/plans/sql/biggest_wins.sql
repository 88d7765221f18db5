-- largest winning margins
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
done AS (
    SELECT * FROM matches
    WHERE status = 'complete' AND homegoalcount IS NOT NULL AND awaygoalcount IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY abs(homegoalcount - awaygoalcount) DESC, totalgoalcount DESC NULLS LAST, match_id) AS INTEGER) AS rank,
       match_id, home_name, away_name, homegoalcount, awaygoalcount, abs(homegoalcount - awaygoalcount) AS margin
FROM done ORDER BY margin DESC, totalgoalcount DESC NULLS LAST, match_id LIMIT 10
