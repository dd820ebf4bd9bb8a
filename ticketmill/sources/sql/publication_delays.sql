WITH delays AS (
    SELECT date_trunc('month', created_at)::TIMESTAMP AS month,
           ceil(greatest(epoch_us(published_at) - epoch_us(created_at), 0) / 3600000000)::BIGINT AS hours
    FROM {backfill_records}
)
SELECT month, count(*) AS record_count, median(hours) AS median_delay_hours,
       quantile_disc(hours, 0.9) AS p90_delay_hours, quantile_disc(hours, 0.99) AS p99_delay_hours,
       max(hours) AS max_delay_hours
FROM delays
GROUP BY month
