-- first counting delivery per match, totalled per kickoff day
WITH firsts AS (
    SELECT * FROM match_docs
    WHERE date_unix IS NOT NULL
      AND epoch_us(landed_at) / 1e6 <= (floor(date_unix / 86400) + 1) * 86400 + 48 * 3600
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY landed_at, totalGoalCount DESC NULLS LAST,
            homeGoalCount DESC NULLS LAST, awayGoalCount DESC NULLS LAST, date_unix DESC NULLS LAST, status DESC NULLS LAST, attendance DESC NULLS LAST, team_a_xg DESC NULLS LAST, team_b_xg DESC NULLS LAST, homeID DESC NULLS LAST, awayID DESC NULLS LAST, competition_id DESC NULLS LAST, home_name DESC NULLS LAST, away_name DESC NULLS LAST, stadium_name DESC NULLS LAST, stadium_location DESC NULLS LAST,
            len(coalesce(team_a_goal_details, [])) DESC, len(coalesce(team_b_goal_details, [])) DESC) = 1
)
SELECT DATE '1970-01-01' + CAST(floor(date_unix / 86400) AS INTEGER) AS match_date,
       count(*) AS matches, CAST(coalesce(sum(totalGoalCount), 0) AS BIGINT) AS goals
FROM firsts GROUP BY 1
