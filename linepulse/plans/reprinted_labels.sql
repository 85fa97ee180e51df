-- Labels printed under two or more print ids, with their lines, first and last print and quantity.
SELECT label, count(*) AS prints, list_sort(list_distinct(list(line))) AS lines,
       min(man_t_stamp) AS first_print, max(man_t_stamp) AS last_print, sum(erp_quantity) AS quantity
FROM (SELECT DISTINCT print_id, rtrim(line) AS line, man_t_stamp, erp_quantity, label FROM print_log)
GROUP BY label HAVING count(*) >= 2
