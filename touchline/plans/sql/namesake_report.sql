-- names held by several players
WITH players AS (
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
)
SELECT known_as, count(*) AS players, min(player_id) AS min_player_id
FROM players WHERE known_as IS NOT NULL GROUP BY known_as HAVING count(*) >= 2
