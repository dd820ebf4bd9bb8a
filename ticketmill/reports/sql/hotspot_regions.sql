WITH RECURSIVE dense AS MATERIALIZED (
    SELECT floor(latitude * 500)::INTEGER AS cell_y, floor(longitude * 500)::INTEGER AS cell_x, count(*) AS ticket_count
    FROM {location_recovery}
    WHERE origin <> 'none'
    GROUP BY cell_y, cell_x
    QUALIFY count(*) > avg(count(*)) OVER ()
), touching AS MATERIALIZED (
    SELECT [a.cell_y, a.cell_x] AS cell, [b.cell_y, b.cell_x] AS neighbour
    FROM dense AS a JOIN dense AS b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
), reachable(origin, cell) AS (
    SELECT cell, neighbour FROM touching
    UNION
    SELECT origin, neighbour FROM reachable JOIN touching USING (cell)
), regions AS (
    SELECT origin, min(cell) AS region FROM reachable GROUP BY origin
)
SELECT dense.*, region[1] AS region_y, region[2] AS region_x, count(*) OVER (PARTITION BY region) AS region_cells,
       (sum(ticket_count) OVER (PARTITION BY region))::BIGINT AS region_tickets
FROM dense JOIN regions ON origin = [cell_y, cell_x]
