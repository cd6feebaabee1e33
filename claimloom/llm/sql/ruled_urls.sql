-- The columns of url_verdicts that the rules decide. The verdict is null where no rule fits.
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), located AS (
    SELECT
        page_id,
        host: translate(
            regexp_extract(ifnull(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ),
        path: regexp_extract(ifnull(url, ''), '://[^/?#]*([^?#]*)', 1)
    FROM pages
)
SELECT page_id, host, path, rule, verdict
FROM located LEFT JOIN LATERAL (
    SELECT rule: rule_host || rule_path, verdict
    FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule) DESC
    LIMIT 1
) ON true
