WITH spelled AS (
    SELECT 'utm_source' AS label, utm_source AS raw, trim(lower(utm_source)) AS clean
    FROM website_sessions
    UNION ALL
    SELECT 'utm_campaign', utm_campaign, trim(replace(lower(utm_campaign), '-', ''))
    FROM website_sessions
    UNION ALL
    SELECT 'device_type', device_type, trim(lower(device_type)) FROM website_sessions
    UNION ALL
    SELECT 'pageview_url', pageview_url,
           coalesce(nullif(regexp_replace(regexp_replace(lower(pageview_url), '\?(.|\n)*$', ''),
                                          '^ +|[ /]+$', '', 'g'), ''), '/')
    FROM website_pageviews)
SELECT label, raw, nullif(clean, ''), count(*) FROM spelled WHERE raw IS NOT NULL GROUP BY ALL
