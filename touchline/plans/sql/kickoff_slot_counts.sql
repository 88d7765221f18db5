-- matches per UTC weekday and hour
WITH cur AS (
    SELECT * FROM match_docs
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY landed_at DESC, totalGoalCount DESC NULLS LAST,
            homeGoalCount DESC NULLS LAST, awayGoalCount DESC NULLS LAST, date_unix DESC NULLS LAST, status DESC NULLS LAST, attendance DESC NULLS LAST, team_a_xg DESC NULLS LAST, team_b_xg DESC NULLS LAST, homeID DESC NULLS LAST, awayID DESC NULLS LAST, competition_id DESC NULLS LAST, home_name DESC NULLS LAST, away_name DESC NULLS LAST, stadium_name DESC NULLS LAST, stadium_location DESC NULLS LAST,
            len(coalesce(team_a_goal_details, [])) DESC, len(coalesce(team_b_goal_details, [])) DESC) = 1
),
time_dim AS (
    SELECT date_unix,
           CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(date_unix) AS TIMESTAMP) AS ko_ts
    FROM cur WHERE date_unix IS NOT NULL
)
SELECT CAST(dayofweek(ko_ts) + 1 AS INTEGER) AS weekday, CAST(hour(ko_ts) AS INTEGER) AS hour, count(*) AS matches
FROM time_dim GROUP BY ALL
