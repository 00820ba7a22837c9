SELECT place, name, url, texts[1] AS image_url, texts[2] AS discord_url, texts[3] AS created_date,
       texts[4] AS web_url, texts[5] AS twitter_user, slug
FROM (
    SELECT *, json_extract_string(
        CASE WHEN json_valid(details) THEN details END,
        ['$.image_url', '$.discord_url', '$.created_date', '$.external_url', '$.twitter_username']
    ) AS texts
    FROM collections
)
JOIN (VALUES (1, 'tin-herons'), (2, 'moss-lanterns')) asked(place, slug) USING (slug)
ORDER BY place
