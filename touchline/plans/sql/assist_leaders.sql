-- top assist providers
WITH cur AS (
    SELECT * FROM match_docs
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY landed_at DESC, totalGoalCount DESC NULLS LAST,
            homeGoalCount DESC NULLS LAST, awayGoalCount DESC NULLS LAST, date_unix DESC NULLS LAST, status DESC NULLS LAST, attendance DESC NULLS LAST, team_a_xg DESC NULLS LAST, team_b_xg DESC NULLS LAST, homeID DESC NULLS LAST, awayID DESC NULLS LAST, competition_id DESC NULLS LAST, home_name DESC NULLS LAST, away_name DESC NULLS LAST, stadium_name DESC NULLS LAST, stadium_location DESC NULLS LAST,
            len(coalesce(team_a_goal_details, [])) DESC, len(coalesce(team_b_goal_details, [])) DESC) = 1
),
raw_goals AS (
    SELECT c.id AS match_id, c.competition_id, c.homeID AS homeid, c.awayID AS awayid, c.date_unix,
           'home' AS side, 0 AS side_rank, t.i AS pos, c.team_a_goal_details[t.i + 1] AS g
    FROM cur c, unnest(range(len(coalesce(c.team_a_goal_details, [])))) AS t(i)
    UNION ALL
    SELECT c.id, c.competition_id, c.homeID, c.awayID, c.date_unix,
           'away', 1, t.i, c.team_b_goal_details[t.i + 1]
    FROM cur c, unnest(range(len(coalesce(c.team_b_goal_details, [])))) AS t(i)
),
parsed AS (
    SELECT match_id, competition_id, homeid, awayid, date_unix, side, side_rank, pos,
           g.player_id AS player_id, g.assist_player_id AS assist_player_id,
           g.extra AS extra, g.time AS time,
           CASE WHEN regexp_matches(g.time, '^\s*([0-9]+)(\+([0-9]+))?\s*$')
                 AND (regexp_extract(g.time, '^\s*([0-9]+)(\+([0-9]+))?\s*$', 3) = ''
                      OR TRY_CAST(regexp_extract(g.time, '^\s*([0-9]+)(\+([0-9]+))?\s*$', 3) AS INTEGER) IS NOT NULL)
                THEN TRY_CAST(regexp_extract(g.time, '^\s*([0-9]+)(\+([0-9]+))?\s*$', 1) AS INTEGER) END AS minute,
           regexp_extract(g.time, '^\s*([0-9]+)(\+([0-9]+))?\s*$', 3) AS stoppage_text
    FROM raw_goals
),
goals AS (
    SELECT match_id * 1000 + row_number() OVER (
               PARTITION BY match_id
               ORDER BY minute IS NULL, minute,
                        CASE WHEN minute IS NULL THEN NULL
                             WHEN stoppage_text = '' THEN 0
                             ELSE TRY_CAST(stoppage_text AS INTEGER) END,
                        side_rank, pos) AS goal_id,
           match_id, competition_id, homeid, awayid, date_unix, player_id, assist_player_id,
           extra, time, side, minute,
           CASE WHEN minute IS NULL THEN NULL
                WHEN stoppage_text = '' THEN 0
                ELSE TRY_CAST(stoppage_text AS INTEGER) END AS stoppage,
           DATE '1970-01-01' + CAST(floor(date_unix / 86400) AS INTEGER) AS match_date
    FROM parsed
),
players AS (
    SELECT id AS player_id, first_name, last_name, age, club_team_id,
           TRY_CAST(NULLIF(regexp_extract(height, '^\s*([0-9]+)\s*$', 1), '') AS INTEGER) AS height,
           TRY_CAST(NULLIF(regexp_extract(weight, '^\s*([0-9]+)\s*$', 1), '') AS INTEGER) AS weight,
           position, nationality, known_as
    FROM player_docs
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY last_match_timestamp DESC NULLS LAST, ending_year DESC NULLS LAST,
                 competition_id DESC NULLS LAST, club_team_id DESC NULLS LAST,
                 age DESC NULLS LAST, known_as DESC NULLS LAST, first_name DESC NULLS LAST,
                 last_name DESC NULLS LAST, position DESC NULLS LAST, nationality DESC NULLS LAST,
                 height DESC NULLS LAST, weight DESC NULLS LAST) = 1
),
credited AS (
    SELECT * FROM goals WHERE NOT coalesce(upper(trim(extra, ' 	
')) = '(OG)', false)
)
, per AS (
    SELECT assist_player_id AS player_id, count(*) AS assists FROM credited
    WHERE assist_player_id IS NOT NULL AND assist_player_id <> -1 GROUP BY assist_player_id
)
SELECT CAST(row_number() OVER (ORDER BY assists DESC, per.player_id) AS INTEGER) AS rank,
       per.player_id, p.known_as, assists
FROM per LEFT JOIN players p ON p.player_id = per.player_id
ORDER BY assists DESC, per.player_id LIMIT 10
