WITH marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY forecourt_id ORDER BY sent_at) + INTERVAL 168 HOUR
        AS after_silence
    FROM (SELECT DISTINCT forecourt_id, price_timestamp AS sent_at FROM price_reports)
    WHERE sent_at IS NOT NULL
)
SELECT forecourt_id, min(sent_at) AS first_report, max(sent_at) AS last_report, count(*) AS messages
FROM (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY forecourt_id ORDER BY sent_at) AS spell
    FROM marked
)
GROUP BY forecourt_id, spell
