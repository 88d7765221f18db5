-- time dimension: calendar parts of each distinct UTC kickoff (Sunday = 1)
WITH cur AS (
    SELECT * FROM match_docs
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY landed_at DESC, totalGoalCount DESC NULLS LAST,
            homeGoalCount DESC NULLS LAST, awayGoalCount DESC NULLS LAST, date_unix DESC NULLS LAST, status DESC NULLS LAST, attendance DESC NULLS LAST, team_a_xg DESC NULLS LAST, team_b_xg DESC NULLS LAST, homeID DESC NULLS LAST, awayID DESC NULLS LAST, competition_id DESC NULLS LAST, home_name DESC NULLS LAST, away_name DESC NULLS LAST, stadium_name DESC NULLS LAST, stadium_location DESC NULLS LAST,
            len(coalesce(team_a_goal_details, [])) DESC, len(coalesce(team_b_goal_details, [])) DESC) = 1
)
SELECT date_unix, ko_ts, CAST(hour(ko_ts) AS INTEGER) AS hour, CAST(day(ko_ts) AS INTEGER) AS day,
       CAST(weekofyear(ko_ts) AS INTEGER) AS week, CAST(month(ko_ts) AS INTEGER) AS month,
       CAST(year(ko_ts) AS INTEGER) AS year, CAST(dayofweek(ko_ts) + 1 AS INTEGER) AS weekday,
       CAST(ko_ts AS DATE) AS match_date
FROM (SELECT date_unix, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(date_unix) AS ko_ts
      FROM (SELECT DISTINCT date_unix FROM cur WHERE date_unix IS NOT NULL))
