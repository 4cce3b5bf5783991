WITH rules(domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           list_min(list_intersect(regexp_extract_all(host, '[a-z]+'), [
               'ads', 'adserver', 'adult', 'bets', 'betting', 'casino', 'escort', 'malware',
               'phishing', 'pills', 'poker', 'porn', 'spam', 'viagra', 'warez', 'xxx'])) AS blocked_word
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule,
       coalesce(verdict, if(blocked_word IS NULL, 'allow', 'block')) AS verdict, blocked_word
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
