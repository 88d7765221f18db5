-- teams: greatest record per id
WITH teams AS (
    SELECT id AS team_id, name, english_name, country, continent,
           TRY_CAST(NULLIF(regexp_extract(founded, '^\s*([0-9]+)\s*$', 1), '') AS INTEGER) AS founded
    FROM team_docs
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY name DESC NULLS LAST, english_name DESC NULLS LAST, country DESC NULLS LAST,
                 continent DESC NULLS LAST, founded DESC NULLS LAST) = 1
)
SELECT * FROM teams
