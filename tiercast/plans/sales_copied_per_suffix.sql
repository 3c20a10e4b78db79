-- One full copy of the raw sales per fan-out target table_east and table_west.
SELECT t.target, s.* FROM (VALUES ('table_east'), ('table_west')) AS t(target) CROSS JOIN sales_raw s
