-- Every raw sale row, unchanged.
SELECT * FROM sales_raw
