-- team records of watched teams
WITH w AS (SELECT DISTINCT teamID FROM team_watchlist)
SELECT t.* FROM team_docs t WHERE t.id IN (SELECT teamID FROM w)
