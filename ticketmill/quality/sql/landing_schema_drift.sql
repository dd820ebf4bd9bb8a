WITH members AS (
    SELECT file_path, member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM {dated_lines} AS line, json_each(line.record) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY file_path, line_no, member.key)
)
SELECT field_name, json_type, count(*) AS line_count, min(file_path) AS first_file, max(file_path) AS last_file,
       field_name IN (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (_ingested_at, _source_file)
                                               FROM bronze_complaints)) AS in_schema
FROM members
GROUP BY field_name, json_type
