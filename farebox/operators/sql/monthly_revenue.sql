-- Count and total of bills per year and month.
SELECT year, month, count(*)::BIGINT AS bills, sum(amount) AS total FROM billing GROUP BY 1, 2 ORDER BY 1, 2
