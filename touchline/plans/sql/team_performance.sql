-- per-team results, goals and xG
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
),
teams AS (
    SELECT id AS team_id, name, english_name, country, continent,
           TRY_CAST(NULLIF(regexp_extract(founded, '^\s*([0-9]+)\s*$', 1), '') AS INTEGER) AS founded
    FROM team_docs
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY name DESC NULLS LAST, english_name DESC NULLS LAST, country DESC NULLS LAST,
                 continent DESC NULLS LAST, founded DESC NULLS LAST) = 1
)
SELECT s.team_id, t.name, count(*) AS played,
       count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
       count(*) FILTER (WHERE gf < ga) AS lost,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
       sum(xf) AS xg_for, sum(xa) AS xg_against
FROM sides s LEFT JOIN teams t ON t.team_id = s.team_id
GROUP BY s.team_id, t.name
