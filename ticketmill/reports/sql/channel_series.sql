WITH counts AS (SELECT * FROM {channel_trends} WHERE month IS NOT NULL), grid AS (
    SELECT m.month, c.intake_channel, coalesce(complaint_count, 0) AS complaint_count
    FROM (SELECT DISTINCT month FROM counts) AS m
    CROSS JOIN (SELECT DISTINCT intake_channel FROM counts) AS c
    LEFT JOIN counts ON counts.month = m.month AND counts.intake_channel IS NOT DISTINCT FROM c.intake_channel
)
SELECT grid.*, grid.complaint_count / sum(grid.complaint_count) OVER (PARTITION BY grid.month) AS month_share,
       grid.complaint_count - before.complaint_count AS count_change
FROM grid
LEFT JOIN grid AS before
    ON before.month = grid.month - INTERVAL 1 MONTH AND before.intake_channel IS NOT DISTINCT FROM grid.intake_channel
