-- late first deliveries per competition
WITH firsts AS (
    SELECT * FROM match_docs WHERE date_unix IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, totalGoalCount DESC NULLS LAST,
            homeGoalCount DESC NULLS LAST, awayGoalCount DESC NULLS LAST, date_unix DESC NULLS LAST, status DESC NULLS LAST, attendance DESC NULLS LAST, team_a_xg DESC NULLS LAST, team_b_xg DESC NULLS LAST, homeID DESC NULLS LAST, awayID DESC NULLS LAST, competition_id DESC NULLS LAST, home_name DESC NULLS LAST, away_name DESC NULLS LAST, stadium_name DESC NULLS LAST, stadium_location DESC NULLS LAST,
            len(coalesce(team_a_goal_details, [])) DESC, len(coalesce(team_b_goal_details, [])) DESC) = 1
)
SELECT competition_id, count(*) AS matches,
       count(*) FILTER (WHERE (epoch_us(landed_at) / 1e6 - date_unix) / 3600.0 > 48) AS late_matches,
       max((epoch_us(landed_at) / 1e6 - date_unix) / 3600.0) AS max_lag_hours
FROM firsts GROUP BY competition_id
