WITH RECURSIVE members AS (
    SELECT DISTINCT user_name, team_name FROM live_events WHERE user_name <> '' AND team_name <> ''
), links AS (
    SELECT DISTINCT one.team_name AS source, other.team_name AS target
    FROM members AS one JOIN members AS other USING (user_name)
), reachable AS (
    SELECT source AS team_name, target FROM links
    UNION
    SELECT team_name, links.target FROM reachable JOIN links ON reachable.target = links.source
), grouped AS (
    SELECT team_name, min(target) AS group_name FROM reachable GROUP BY team_name
), sizes AS (
    SELECT group_name, count(DISTINCT team_name) AS group_teams, count(DISTINCT user_name) AS group_users
    FROM grouped JOIN members USING (team_name)
    GROUP BY group_name
)
SELECT team_name, group_name, group_teams, group_users FROM grouped JOIN sizes USING (group_name)
