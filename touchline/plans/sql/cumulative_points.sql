-- running points and goal difference per competition and team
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
),
sides AS (
    SELECT match_id, competition_id, date_unix, homeid AS team_id, awayid AS opponent_id,
           homegoalcount AS gf, awaygoalcount AS ga, team_a_xg AS xf, team_b_xg AS xa FROM done
    UNION ALL
    SELECT match_id, competition_id, date_unix, awayid, homeid,
           awaygoalcount, homegoalcount, team_b_xg, team_a_xg FROM done
)
SELECT competition_id, team_id, match_id, date_unix,
       CAST(row_number() OVER w AS INTEGER) AS matchday,
       CAST(sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) OVER w AS BIGINT) AS points_total,
       CAST(sum(gf - ga) OVER w AS BIGINT) AS goal_difference_total
FROM sides WHERE date_unix IS NOT NULL
WINDOW w AS (PARTITION BY competition_id, team_id ORDER BY date_unix, match_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
