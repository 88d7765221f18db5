-- current deliveries breaking a consistency rule
WITH cur AS (
    SELECT * FROM match_docs
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY landed_at DESC, totalGoalCount DESC NULLS LAST,
            homeGoalCount DESC NULLS LAST, awayGoalCount DESC NULLS LAST, date_unix DESC NULLS LAST, status DESC NULLS LAST, attendance DESC NULLS LAST, team_a_xg DESC NULLS LAST, team_b_xg DESC NULLS LAST, homeID DESC NULLS LAST, awayID DESC NULLS LAST, competition_id DESC NULLS LAST, home_name DESC NULLS LAST, away_name DESC NULLS LAST, stadium_name DESC NULLS LAST, stadium_location DESC NULLS LAST,
            len(coalesce(team_a_goal_details, [])) DESC, len(coalesce(team_b_goal_details, [])) DESC) = 1
)
SELECT id AS match_id, rule, status FROM (
    SELECT id, status, 'home_count' AS rule,
           coalesce(homeGoalCount <> len(coalesce(team_a_goal_details, [])), true) AS broken FROM cur
    UNION ALL
    SELECT id, status, 'away_count', coalesce(awayGoalCount <> len(coalesce(team_b_goal_details, [])), true) FROM cur
    UNION ALL
    SELECT id, status, 'total_count', coalesce(totalGoalCount <> homeGoalCount + awayGoalCount, true) FROM cur
    UNION ALL
    SELECT id, status, 'no_kickoff', date_unix IS NULL FROM cur
) WHERE broken
