SELECT *, (row_number() OVER (ORDER BY open_count DESC, agency NULLS LAST))::INTEGER AS rank_no
FROM (
    SELECT agency, count(*) AS pair_count, sum(open_count)::BIGINT AS open_count FROM {well_used_pairs} GROUP BY agency
)
