-- The ten shift windows furthest short of their scheduled bottles, over shift_totals.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY scheduled - warehouse DESC, line, shift_date, shift) AS INTEGER) AS rank,
           line, shift_date, shift, scheduled, warehouse, scheduled - warehouse AS shortfall
    FROM shift_totals)
WHERE rank <= 10
