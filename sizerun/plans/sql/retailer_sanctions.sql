-- Retailers ranked by the sanctions on their Extra Large bras.
SELECT retailer, count(*) AS xl_rows,
       count(*) FILTER (warning_sanction = 'Warning') AS warnings,
       count(*) FILTER (warning_sanction = 'Sanction') AS sanctions,
       rank() OVER (ORDER BY sanctions DESC)::INT AS sanction_rank
FROM extra_large_bra_rows
GROUP BY retailer
